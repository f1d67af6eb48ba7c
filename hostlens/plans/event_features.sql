WITH
-- @events
SELECT event_time, _host, _process, _cmd, cmd_len, proc_depth, hour_of_day, is_system_ctx, time_window
FROM evx
