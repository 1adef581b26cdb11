SELECT topic, partition_no, count(*) AS message_count, max(msg_offset) + 1 AS end_offset, committed_offset,
    count(*) FILTER (is_pending) AS pending_count, min(appended_at) FILTER (is_pending) AS oldest_pending_at,
    coalesce(committed_offset < min(msg_offset), false) AS expired, max(with_same_key) / count(*) AS top_key_share
FROM (
    SELECT *, coalesce(msg_offset >= committed_offset, true) AS is_pending,
        count(msg_key) OVER (PARTITION BY topic, partition_no, msg_key) AS with_same_key
    FROM topic_messages LEFT JOIN consumer_offsets USING (topic, partition_no)
)
GROUP BY topic, partition_no, committed_offset
