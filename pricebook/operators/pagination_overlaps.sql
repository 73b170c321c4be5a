-- Page boundaries where the next page repeats the previous page's last item (DuckDB).
WITH chosen AS (
    SELECT page_id, run_id, page_no FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, page_no ORDER BY fetched_at DESC, page_id DESC) AS rk
        FROM price_pages WHERE status = 200) WHERE rk = 1
),
on_page AS (SELECT i.*, c.run_id, c.page_no FROM price_items i JOIN chosen c ON c.page_id = i.page_id),
last_item AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY item_no DESC) AS rk FROM on_page) WHERE rk = 1),
first_item AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY page_id) AS rk FROM on_page WHERE item_no = 0) WHERE rk = 1)
SELECT f.run_id, f.page_no, f.meter_id
FROM first_item f JOIN last_item l ON l.run_id = f.run_id AND l.page_no + 1 = f.page_no
WHERE f.currency_code IS NOT DISTINCT FROM l.currency_code AND f.tier_minimum_units IS NOT DISTINCT FROM l.tier_minimum_units
  AND f.reservation_term IS NOT DISTINCT FROM l.reservation_term AND f.retail_price IS NOT DISTINCT FROM l.retail_price
  AND f.unit_price IS NOT DISTINCT FROM l.unit_price AND f.arm_region_name IS NOT DISTINCT FROM l.arm_region_name
  AND f.location IS NOT DISTINCT FROM l.location AND f.effective_start_date IS NOT DISTINCT FROM l.effective_start_date
  AND f.meter_id IS NOT DISTINCT FROM l.meter_id AND f.meter_name IS NOT DISTINCT FROM l.meter_name
  AND f.product_id IS NOT DISTINCT FROM l.product_id AND f.product_name IS NOT DISTINCT FROM l.product_name
  AND f.sku_id IS NOT DISTINCT FROM l.sku_id AND f.sku_name IS NOT DISTINCT FROM l.sku_name
  AND f.service_name IS NOT DISTINCT FROM l.service_name AND f.service_id IS NOT DISTINCT FROM l.service_id
  AND f.service_family IS NOT DISTINCT FROM l.service_family AND f.unit_of_measure IS NOT DISTINCT FROM l.unit_of_measure
  AND f.type IS NOT DISTINCT FROM l.type AND f.is_primary_meter_region IS NOT DISTINCT FROM l.is_primary_meter_region
  AND f.arm_sku_name IS NOT DISTINCT FROM l.arm_sku_name AND f.savings_plan IS NOT DISTINCT FROM l.savings_plan
