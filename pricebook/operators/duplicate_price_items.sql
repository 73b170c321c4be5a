-- Meters listed more than once within one crawl (DuckDB).
SELECT p.run_id, i.meter_id, count(*) AS copies,
    count(DISTINCT (i.page_id, i.item_no)) AS positions,
    count(DISTINCT i.page_id) AS pages,
    count(DISTINCT i.unit_price) AS distinct_prices
FROM price_items i JOIN price_pages p ON p.page_id = i.page_id AND p.status = 200
WHERE i.meter_id IS NOT NULL
GROUP BY p.run_id, i.meter_id HAVING count(*) > 1
