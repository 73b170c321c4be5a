-- Capability names per resource type with frequency and value counts (DuckDB).
WITH recs AS (SELECT row_number() OVER () AS rid, run_id, resource_type, from_json(capabilities, '[{"name":"VARCHAR","value":"VARCHAR"}]') AS caps
              FROM sku_records WHERE json_valid(capabilities) AND json_type(capabilities) = 'ARRAY'),
entries AS (SELECT rid, run_id, resource_type, unnest(caps).name AS capability_name, unnest(caps).value AS value FROM recs),
per_rec AS (SELECT rid, run_id, resource_type, capability_name, count(*) AS n FROM entries WHERE capability_name IS NOT NULL GROUP BY ALL)
SELECT p.resource_type, p.capability_name, count(*) AS records,
    (SELECT count(DISTINCT e.value) FROM entries e WHERE e.resource_type = p.resource_type AND e.capability_name = p.capability_name) AS distinct_values,
    count(*) FILTER (WHERE n > 1) AS repeated_in_record, min(run_id) AS first_run, max(run_id) AS last_run
FROM per_rec p GROUP BY p.resource_type, p.capability_name
