-- Every payload with its body as a JSON object, if it is one, opened at its feed's section.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS doc
    FROM api_payloads LEFT JOIN (SELECT DISTINCT feed, section FROM feed_fields) USING (feed)
),
sections AS (SELECT *, doc -> section AS members, doc -> (section || '_units') AS units FROM objects)
SELECT * EXCLUDE (body, doc), doc IS NOT NULL AS is_object,
    CASE
        WHEN section = 'current' THEN CASE WHEN (members ->> 'time') <> '' THEN [members ->> 'time'] END
        ELSE members ->> '$.time[*]'
    END AS time_texts
FROM sections
