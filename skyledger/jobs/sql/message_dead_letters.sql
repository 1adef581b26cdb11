-- uses: decoded_messages
SELECT topic, partition_no, msg_offset, reason, octet_length(msg_value) AS value_bytes
FROM decoded_messages WHERE reason IS NOT NULL
