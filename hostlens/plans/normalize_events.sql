WITH
-- @events
SELECT event_time, event_id, _process, _parent, _cmd, _host, _user, _image_loaded,
       _target_image, _target_filename, signed, signature_status, hashes
FROM valid
