-- Per run: fetches, last page, completeness, items, rejected and empty pages (DuckDB).
WITH rejected AS (
    WITH items AS (
        SELECT i.*, p.run_id
        FROM price_items i
        JOIN price_pages p ON p.page_id = i.page_id AND p.status = 200
    ),
    checked AS (
        SELECT *,
            (   (tier_minimum_units IS NOT NULL AND NOT (regexp_full_match(tier_minimum_units, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(tier_minimum_units AS DECIMAL(24,10)) IS NOT NULL))
             OR (retail_price IS NOT NULL AND NOT (regexp_full_match(retail_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(retail_price AS DECIMAL(24,10)) IS NOT NULL))
             OR (unit_price IS NOT NULL AND NOT (regexp_full_match(unit_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(unit_price AS DECIMAL(24,10)) IS NOT NULL))
             OR coalesce(len(list_filter(savings_plan, lambda e:
                    (e.unit_price IS NOT NULL AND NOT (regexp_full_match(e.unit_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(e.unit_price AS DECIMAL(24,10)) IS NOT NULL))
                 OR (e.retail_price IS NOT NULL AND NOT (regexp_full_match(e.retail_price, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND try_cast(e.retail_price AS DECIMAL(24,10)) IS NOT NULL))
                )) > 0, false)
            ) AS bad_number,
            (effective_start_date IS NOT NULL AND NOT coalesce(
                regexp_full_match(substr(effective_start_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND try_cast(substr(effective_start_date, 1, 10) AS DATE) IS NOT NULL, false)) AS bad_date,
            (   coalesce(length(currency_code) > 10, false)
             OR coalesce(length(reservation_term) > 50, false)
             OR coalesce(length(arm_region_name) > 100, false)
             OR coalesce(length(location) > 100, false)
             OR coalesce(length(meter_id) > 100, false)
             OR coalesce(length(meter_name) > 100, false)
             OR coalesce(length(product_id) > 100, false)
             OR coalesce(length(sku_id) > 100, false)
             OR coalesce(length(product_name) > 100, false)
             OR coalesce(length(sku_name) > 100, false)
             OR coalesce(length(service_name) > 100, false)
             OR coalesce(length(service_id) > 100, false)
             OR coalesce(length(service_family) > 100, false)
             OR coalesce(length(unit_of_measure) > 50, false)
             OR coalesce(length(type) > 50, false)
             OR coalesce(length(arm_sku_name) > 100, false)
             OR coalesce(len(list_filter(savings_plan, lambda e: length(e.term) > 50)) > 0, false)
            ) AS long_text
        FROM items
    )
    SELECT c.page_id, p.run_id, p.page_no,
        count(DISTINCT c.item_no) AS items,
        count(DISTINCT CASE WHEN bad_number OR bad_date OR long_text THEN c.item_no END) AS bad_items,
        bool_or(bad_number) AS bad_number, bool_or(bad_date) AS bad_date, bool_or(long_text) AS long_text
    FROM checked c JOIN price_pages p ON p.page_id = c.page_id
    GROUP BY c.page_id, p.run_id, p.page_no
    HAVING bool_or(bad_number OR bad_date OR long_text)
)
SELECT r.run_id,
    (SELECT count(*) FROM price_pages p WHERE p.run_id = r.run_id AND p.status = 200) AS pages_ok,
    (SELECT count(*) FROM price_pages p WHERE p.run_id = r.run_id AND p.status <> 200) AS failed_fetches,
    (SELECT max(page_no) FROM price_pages p WHERE p.run_id = r.run_id) AS last_page_no,
    EXISTS (SELECT 1 FROM price_pages p WHERE p.run_id = r.run_id AND p.status = 200 AND p.next_page_link IS NULL
            AND p.page_no = (SELECT max(page_no) FROM price_pages q WHERE q.run_id = r.run_id)) AS complete,
    (SELECT count(*) FROM (SELECT DISTINCT i.page_id, i.item_no FROM price_items i JOIN price_pages p ON p.page_id = i.page_id
                           WHERE p.run_id = r.run_id AND p.status = 200)) AS items,
    (SELECT count(*) FROM rejected j WHERE j.run_id = r.run_id) AS rejected_pages,
    (SELECT count(*) FROM price_pages p WHERE p.run_id = r.run_id AND p.status = 200
            AND NOT EXISTS (SELECT 1 FROM price_items i WHERE i.page_id = p.page_id)) AS empty_pages
FROM refresh_runs r
