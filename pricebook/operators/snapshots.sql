-- Typed snapshots table (DuckDB): loadable records of its resource type.
WITH judged AS (
    SELECT *,
        CASE
            WHEN false THEN 'locations'
            WHEN (capabilities IS NOT NULL AND NOT (capabilities IS NOT NULL AND json_valid(capabilities) AND json_type(capabilities) = 'ARRAY')) THEN 'capabilities_not_array'
            WHEN coalesce(len(caps) <> len(list_distinct(list_transform(caps, lambda e: e.name))), false) THEN 'duplicate_capability'
            WHEN coalesce(len(list_filter(caps, lambda e: false)) > 0, false) THEN 'bad_value'
        END AS reason
    FROM (
        SELECT *,
            CASE WHEN (capabilities IS NOT NULL AND json_valid(capabilities) AND json_type(capabilities) = 'ARRAY')
                 THEN list_filter(from_json(capabilities, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda e: e.name IN (NULL))
            END AS caps,
            CASE WHEN locations IS NOT NULL AND json_valid(locations) AND json_type(locations) = 'ARRAY'
                 THEN json_array_length(locations) END AS n_locations
        FROM sku_records
        WHERE resource_type = 'snapshots'
    )
)
SELECT
    run_id,
    CASE WHEN api_versions <> 'null' THEN api_versions END AS apiversions,
    CASE WHEN capabilities <> 'null' THEN capabilities END AS capabilities,
    CASE WHEN capacity <> 'null' THEN capacity END AS capacity,
    CASE WHEN costs <> 'null' THEN costs END AS costs,
    CASE WHEN family <> 'null' THEN family END AS family,
    CASE WHEN kind <> 'null' THEN kind END AS kind,
    location_info AS locationinfo,
    CASE WHEN locations <> 'null' THEN locations END AS locations,
    CASE WHEN name <> 'null' THEN name END AS name,
    CASE WHEN resource_type <> 'null' THEN resource_type END AS resourcetype,
    CASE WHEN restrictions <> '"[]"' THEN restrictions END AS restrictions,
    CASE WHEN size <> 'null' THEN size END AS size,
    CASE WHEN tier <> 'null' THEN tier END AS tier
FROM judged
WHERE reason IS NULL
