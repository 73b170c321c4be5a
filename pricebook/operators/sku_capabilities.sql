-- One row per capability entry of every SKU record (DuckDB).
SELECT run_id, resource_type, name,
    CASE WHEN json_valid(locations) AND json_type(locations) = 'ARRAY' AND json_array_length(locations) > 0 THEN json_extract_string(locations, '$[0]') END AS location,
    CAST(generate_subscripts(caps, 1) - 1 AS INTEGER) AS ordinal, unnest(caps).name AS capability_name, unnest(caps).value AS capability_value
FROM (SELECT *, from_json(capabilities, '[{"name":"VARCHAR","value":"VARCHAR"}]') AS caps FROM sku_records
      WHERE json_valid(capabilities) AND json_type(capabilities) = 'ARRAY')
