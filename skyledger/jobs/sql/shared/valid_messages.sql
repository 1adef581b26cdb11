-- The messages that can be loaded.
-- uses: decoded_messages
SELECT * EXCLUDE (reason, msg_value) FROM decoded_messages WHERE reason IS NULL
