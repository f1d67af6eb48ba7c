WITH
-- @events
SELECT * FROM evid
