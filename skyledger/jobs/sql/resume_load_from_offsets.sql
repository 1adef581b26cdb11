-- uses: decoded_messages
SELECT topic, partition_no, min(msg_offset) FILTER (is_read) AS first_offset,
    count(*) FILTER (is_read AND reason IS NULL) AS loaded_count,
    count(reason) FILTER (is_read) AS rejected_count,
    max(event_time) FILTER (is_read AND reason IS NULL) AS last_event_time,
    coalesce(max(msg_offset) FILTER (is_read) + 1, max(committed_offset)) AS next_offset
FROM (
    SELECT *, coalesce(msg_offset >= committed_offset, true) AS is_read
    FROM decoded_messages LEFT JOIN consumer_offsets USING (topic, partition_no)
)
GROUP BY ALL
