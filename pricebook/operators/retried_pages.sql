-- Page positions whose fetch failed, with recovery (DuckDB).
WITH f AS (
    SELECT *, min(CASE WHEN status <> 200 THEN fetched_at END) OVER (PARTITION BY run_id, page_no) AS first_fail
    FROM price_pages
)
SELECT run_id, page_no,
    count(*) FILTER (WHERE status <> 200) AS failed_fetches,
    list_sort(list_distinct(list(status) FILTER (WHERE status <> 200))) AS statuses,
    bool_or(status = 200) AS recovered,
    (epoch_us(min(CASE WHEN status = 200 AND fetched_at > first_fail THEN fetched_at END)) - epoch_us(min(first_fail))) / 1e6 AS retry_seconds
FROM f GROUP BY run_id, page_no HAVING count(*) FILTER (WHERE status <> 200) > 0
