WITH calendar AS (
    SELECT feed, unnest(generate_series(min(started_at)::DATE, max(started_at)::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM feed_runs GROUP BY feed
)
SELECT calendar.feed, day, count(state) AS run_count, count(*) FILTER (state = 'queued') AS queued,
    count(*) FILTER (state = 'published') AS published, count(*) FILTER (state = 'success') AS success,
    count(*) FILTER (state = 'failed') AS failed, coalesce(sum(produced_count), 0)::BIGINT AS produced_count
FROM calendar LEFT JOIN feed_runs ON feed_runs.feed = calendar.feed AND started_at::DATE = day
GROUP BY calendar.feed, day
