-- Refresh runs per subscription with durations (DuckDB).
SELECT subscription_id, count(*) AS runs,
    count(finished_at) AS finished,
    count(*) - count(finished_at) AS stopped,
    count(*) FILTER (WHERE trigger = 'restart') AS restarts,
    avg(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS mean_seconds,
    max(epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS max_seconds,
    max(CASE WHEN trigger = 'daily' THEN epoch_us(started_at) - epoch_us(scheduled_for) END) / 1e6 AS start_delay_max_seconds
FROM refresh_runs GROUP BY subscription_id
