WITH
-- @events
SELECT * FROM win
