-- SKU restrictions per subscription by blocked value (DuckDB).
WITH r AS (SELECT run_id, subscription_id, resource_type, name,
             unnest(from_json(restrictions, '[{"type":"VARCHAR","values":["VARCHAR"],"restrictionInfo":{"zones":["VARCHAR"]},"reasonCode":"VARCHAR"}]')) AS x
           FROM sku_records WHERE json_valid(restrictions) AND json_type(restrictions) = 'ARRAY' AND json_array_length(restrictions) > 0),
v AS (SELECT run_id, subscription_id, resource_type, name, x.type AS restriction_type, x.reasonCode AS reason_code,
             coalesce(x.restrictionInfo.zones, []) AS zones, unnest(x."values") AS restricted_value FROM r)
SELECT run_id, subscription_id, resource_type, name, restriction_type, reason_code, restricted_value,
    list_sort(list_distinct(flatten(list(zones)))) AS zones
FROM v GROUP BY ALL
