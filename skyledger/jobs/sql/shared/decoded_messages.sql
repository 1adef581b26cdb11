-- Every message with its fields and the reason why it is invalid, if it is.
WITH texts AS (SELECT *, try(decode(msg_value)) AS text FROM topic_messages),
objects AS (
    SELECT *, CASE WHEN json_valid(text) THEN CASE WHEN json_type(text) = 'OBJECT' THEN text END END AS doc FROM texts
),
fields AS (
    SELECT *,
        json_extract_string(doc, ['city', 'domain', 'metric', 'source', 'run_id']) AS labels,
        json_extract_string(doc, ['latitude', 'longitude', 'value']) AS number_texts,
        json_extract_string(doc, ['event_time', 'ingested_at']) AS time_texts
    FROM objects
),
typed AS (
    SELECT *,
        list_transform(number_texts, lambda t: CASE WHEN regexp_full_match(t, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')
            THEN t::DOUBLE END) AS numbers,
        list_transform(time_texts, lambda t:
            CASE WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d(T([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:\d\d)?)?')
                THEN try_cast(regexp_replace(t, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                    - coalesce(nullif(regexp_extract(t, '\+(\d\d:\d\d)$|(-\d\d:\d\d)$').ltrim('+'), '')::INTERVAL,
                        INTERVAL 0 HOUR)
            END) AS times
    FROM fields
)
SELECT topic, partition_no, msg_offset, appended_at, msg_value,
    times[1] AS event_time, labels[1] AS city, numbers[1] AS latitude, numbers[2] AS longitude, labels[2] AS domain,
    labels[3] AS metric, numbers[3] AS value, coalesce(doc ->> 'unit', '') AS unit, labels[4] AS source,
    times[2] AS ingested_at, labels[5] AS run_id,
    CASE
        WHEN msg_value IS NULL THEN 'no_value'
        WHEN doc IS NULL THEN 'bad_json'
        WHEN list_count(labels) + list_count(number_texts) + list_count(time_texts) < 10 THEN 'missing_field'
        WHEN list_count(numbers) < 3 THEN 'bad_number'
        WHEN list_count(times) < 2 THEN 'bad_time'
    END AS reason
FROM typed
