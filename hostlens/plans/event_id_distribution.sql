WITH
-- @events
counts AS (
  SELECT event_id, CAST(count(*) AS BIGINT) AS count FROM valid WHERE event_id IS NOT NULL GROUP BY event_id
)
SELECT CAST(row_number() OVER (ORDER BY count DESC, event_id) AS BIGINT) AS rank, event_id, count,
  CASE event_id WHEN 1 THEN 'Process Create' WHEN 3 THEN 'Network Conn' WHEN 7 THEN 'Image Load'
    WHEN 10 THEN 'Process Access' WHEN 11 THEN 'File Create' WHEN 12 THEN 'Registry'
    WHEN 13 THEN 'Registry Set' WHEN 22 THEN 'DNS Query' WHEN 23 THEN 'File Delete'
    WHEN 4656 THEN 'Object Access' WHEN 4658 THEN 'Handle Close' WHEN 4663 THEN 'File Obj Access'
    WHEN 4673 THEN 'Privileged Svc' WHEN 4688 THEN 'Process Create(Sec)' WHEN 4689 THEN 'Process Exit'
    WHEN 4690 THEN 'Handle Dup' WHEN 5156 THEN 'Net Filter' WHEN 5158 THEN 'Net Filter Bind'
    ELSE CAST(event_id AS VARCHAR) END AS label
FROM counts ORDER BY count DESC, event_id LIMIT 10
