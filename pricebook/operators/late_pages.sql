-- Pages landing over an hour after their fetch, and the pages that overtook them (DuckDB).
WITH late AS (
    SELECT page_id, run_id, page_no, received_at, (epoch_us(received_at) - epoch_us(fetched_at)) / 1e6 AS delay_seconds
    FROM price_pages WHERE (epoch_us(received_at) - epoch_us(fetched_at)) / 1e6 > 3600
)
SELECT l.page_id, l.run_id, l.page_no, l.delay_seconds,
    (SELECT count(*) FROM price_pages p WHERE p.run_id = l.run_id AND p.page_no > l.page_no AND p.received_at < l.received_at) AS overtaken_by
FROM late l
