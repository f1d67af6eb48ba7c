-- Each process with what it and everything it started did.
WITH RECURSIVE nodes AS (
    SELECT DISTINCT process_guid AS node FROM process_events WHERE process_guid IS NOT NULL
), creations AS (
    SELECT process_guid AS node, parent_process_guid AS parent,
           row_number() OVER (PARTITION BY process_guid
                              ORDER BY event_time NULLS LAST, parent_process_guid NULLS LAST) AS place
    FROM process_events WHERE event_id = 1 AND process_guid IS NOT NULL
), parents AS (
    SELECT node, parent FROM creations WHERE place = 1 AND parent IN (SELECT node FROM nodes)
), tree AS (
    SELECT node AS root, node FROM nodes
    UNION
    SELECT tree.root, parents.node FROM tree JOIN parents ON parents.parent = tree.node
)
SELECT root AS process_guid,
       count(DISTINCT tree.node) AS processes,
       count(*) FILTER (event_id = 3) AS connections,
       count(DISTINCT destination_ip) FILTER (event_id = 3) AS destinations,
       count(*) FILTER (event_id = 11) AS files_created,
       count(*) FILTER (event_id = 10 AND contains(lower(target_image), 'lsass')) AS lsass_accesses
FROM tree JOIN process_events e ON e.process_guid = tree.node
GROUP BY root
