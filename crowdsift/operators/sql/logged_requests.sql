SELECT * FROM cdn_log WHERE channel_id <> '' AND session_id <> ''
