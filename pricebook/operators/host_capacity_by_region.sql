-- Dedicated host types and capacity per region and pull (DuckDB).
WITH hosts AS (
    WITH judged AS (
        SELECT *,
            CASE
                WHEN false THEN 'locations'
                WHEN (capabilities IS NOT NULL AND NOT (capabilities IS NOT NULL AND json_valid(capabilities) AND json_type(capabilities) = 'ARRAY')) THEN 'capabilities_not_array'
                WHEN coalesce(len(caps) <> len(list_distinct(list_transform(caps, lambda e: e.name))), false) THEN 'duplicate_capability'
                WHEN coalesce(len(list_filter(caps, lambda e: (e.name = 'Cores' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'vCPUsPerCore' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'vCPUs' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'SupportsAutoplacement' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE lower((CASE WHEN e.value <> 'null' THEN e.value END)) WHEN 'true' THEN true WHEN 'false' THEN false END) IS NULL))) > 0, false) THEN 'bad_value'
            END AS reason
        FROM (
            SELECT *,
                CASE WHEN (capabilities IS NOT NULL AND json_valid(capabilities) AND json_type(capabilities) = 'ARRAY')
                     THEN list_filter(from_json(capabilities, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda e: e.name IN ('Cores', 'vCPUsPerCore', 'vCPUs', 'SupportsAutoplacement'))
                END AS caps,
                CASE WHEN locations IS NOT NULL AND json_valid(locations) AND json_type(locations) = 'ARRAY'
                     THEN json_array_length(locations) END AS n_locations
            FROM sku_records
            WHERE resource_type = 'hostGroups/hosts'
        )
    )
    SELECT
        run_id,
        CASE WHEN api_versions <> 'null' THEN api_versions END AS apiversions,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'Cores')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'Cores')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'Cores')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'Cores')[1].value END) AS INTEGER) END) AS cores,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'vCPUsPerCore')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'vCPUsPerCore')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'vCPUsPerCore')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'vCPUsPerCore')[1].value END) AS INTEGER) END) AS vcpuspercore,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'vCPUs')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'vCPUs')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'vCPUs')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'vCPUs')[1].value END) AS INTEGER) END) AS vcpus,
        (CASE lower((CASE WHEN list_filter(caps, lambda e: e.name = 'SupportsAutoplacement')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'SupportsAutoplacement')[1].value END)) WHEN 'true' THEN true WHEN 'false' THEN false END) AS supportsautoplacement,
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
)
SELECT run_id, CASE WHEN json_valid(locations) AND json_type(locations) = 'ARRAY' AND json_array_length(locations) > 0 THEN json_extract_string(locations, '$[0]') END AS location,
    count(DISTINCT name) AS host_types, max(vcpus) AS max_vcpus, max(cores) AS max_cores,
    count(DISTINCT name) FILTER (WHERE supportsautoplacement) AS autoplacement_types
FROM hosts GROUP BY ALL
