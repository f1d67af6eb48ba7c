WITH
raw AS (SELECT DISTINCT * FROM endpoint_events),
-- @events raw
SELECT event_time, timezone('UTC', received_at) AS received_at, event_record_id, event_id, _process, _parent,
  _cmd, _host, _user, _image_loaded, _target_image, _target_filename, signed, signature_status, hashes
FROM valid
