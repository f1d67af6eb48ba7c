SELECT channel, event_id, field, CAST(rows AS BIGINT) AS rows, CAST(filled AS BIGINT) AS filled FROM (
  SELECT channel, event_id, count(*) AS rows,
    count(event_time) AS event_time, count(hostname) AS hostname, count(computer) AS computer,
    count(user_name) AS user_name, count(image) AS image, count(new_process_name) AS new_process_name,
    count(parent_image) AS parent_image, count(parent_process_name) AS parent_process_name,
    count(command_line) AS command_line, count(image_loaded) AS image_loaded,
    count(target_image) AS target_image, count(target_filename) AS target_filename,
    count(signed) AS signed, count(signature_status) AS signature_status, count(hashes) AS hashes
  FROM endpoint_events GROUP BY channel, event_id
) UNPIVOT (filled FOR field IN (event_time, hostname, computer, user_name, image, new_process_name,
  parent_image, parent_process_name, command_line, image_loaded, target_image, target_filename,
  signed, signature_status, hashes))
