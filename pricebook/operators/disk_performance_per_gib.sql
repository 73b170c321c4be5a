-- Disk IOPS and bandwidth per GiB of maximum size (DuckDB).
WITH disks AS (
    WITH judged AS (
        SELECT *,
            CASE
                WHEN false THEN 'locations'
                WHEN (capabilities IS NOT NULL AND NOT (capabilities IS NOT NULL AND json_valid(capabilities) AND json_type(capabilities) = 'ARRAY')) THEN 'capabilities_not_array'
                WHEN coalesce(len(caps) <> len(list_distinct(list_transform(caps, lambda e: e.name))), false) THEN 'duplicate_capability'
                WHEN coalesce(len(list_filter(caps, lambda e: (e.name = 'MinIopsPerGiBReadOnly' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MaxIOpsReadWrite' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MaxZonalFaultDomainCount' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'BurstCreditBucketSizeInIO' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MaxBurstBandwidthMBps' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MaxSizeGiB' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MaxIopsPerGiBReadWrite' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MinIopsReadOnly' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MaxIOps' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MinIOpsReadWrite' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MinBandwidthMBps' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MaxBandwidthMBpsReadOnly' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MinIopsPerGiBReadWrite' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MinIOSizeKiBps' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MaxBandwidthMBpsPerformancePlus' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MinBandwidthMBpsReadOnly' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MaxValueOfMaxShares' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MaxBurstDurationInMin' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'BurstCreditBucketSizeInGiB' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MinBandwidthMBpsReadWrite' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MaxBandwidthMBpsReadWrite' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'PlatformFaultDomainCount' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MinIOps' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MaxIOpsPerformancePlus' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MaxBurstIops' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MinSizeGiB' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MaxIopsPerGiBReadOnly' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MaxBandwidthMBps' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MaxIOSizeKiBps' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL) OR (e.name = 'MaxIopsReadOnly' AND (CASE WHEN e.value <> 'null' THEN e.value END) IS NOT NULL AND (CASE WHEN regexp_full_match((CASE WHEN e.value <> 'null' THEN e.value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN e.value <> 'null' THEN e.value END) AS INTEGER) END) IS NULL))) > 0, false) THEN 'bad_value'
            END AS reason
        FROM (
            SELECT *,
                CASE WHEN (capabilities IS NOT NULL AND json_valid(capabilities) AND json_type(capabilities) = 'ARRAY')
                     THEN list_filter(from_json(capabilities, '[{"name":"VARCHAR","value":"VARCHAR"}]'), lambda e: e.name IN ('MinIopsPerGiBReadOnly', 'MaxIOpsReadWrite', 'MaxZonalFaultDomainCount', 'BurstCreditBucketSizeInIO', 'MaxBurstBandwidthMBps', 'MaxSizeGiB', 'MaxIopsPerGiBReadWrite', 'MinIopsReadOnly', 'MaxIOps', 'MinIOpsReadWrite', 'MinBandwidthMBps', 'MaxBandwidthMBpsReadOnly', 'MinIopsPerGiBReadWrite', 'MinIOSizeKiBps', 'MaxBandwidthMBpsPerformancePlus', 'MinBandwidthMBpsReadOnly', 'MaxValueOfMaxShares', 'MaxBurstDurationInMin', 'BurstCreditBucketSizeInGiB', 'MinBandwidthMBpsReadWrite', 'MaxBandwidthMBpsReadWrite', 'PlatformFaultDomainCount', 'MinIOps', 'MaxIOpsPerformancePlus', 'BillingPartitionSizes', 'MaxBurstIops', 'MinSizeGiB', 'MaxIopsPerGiBReadOnly', 'MaxBandwidthMBps', 'MaxIOSizeKiBps', 'MaxIopsReadOnly'))
                END AS caps,
                CASE WHEN locations IS NOT NULL AND json_valid(locations) AND json_type(locations) = 'ARRAY'
                     THEN json_array_length(locations) END AS n_locations
            FROM sku_records
            WHERE resource_type = 'disks'
        )
    )
    SELECT
        run_id,
        CASE WHEN api_versions <> 'null' THEN api_versions END AS apiversions,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MinIopsPerGiBReadOnly')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MinIopsPerGiBReadOnly')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MinIopsPerGiBReadOnly')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MinIopsPerGiBReadOnly')[1].value END) AS INTEGER) END) AS miniopspergibreadonly,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxIOpsReadWrite')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxIOpsReadWrite')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxIOpsReadWrite')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxIOpsReadWrite')[1].value END) AS INTEGER) END) AS maxiopsreadwrite,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxZonalFaultDomainCount')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxZonalFaultDomainCount')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxZonalFaultDomainCount')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxZonalFaultDomainCount')[1].value END) AS INTEGER) END) AS maxzonalfaultdomaincount,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'BurstCreditBucketSizeInIO')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'BurstCreditBucketSizeInIO')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'BurstCreditBucketSizeInIO')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'BurstCreditBucketSizeInIO')[1].value END) AS INTEGER) END) AS burstcreditbucketsizeinio,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxBurstBandwidthMBps')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxBurstBandwidthMBps')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxBurstBandwidthMBps')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxBurstBandwidthMBps')[1].value END) AS INTEGER) END) AS maxburstbandwidthmbps,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxSizeGiB')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxSizeGiB')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxSizeGiB')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxSizeGiB')[1].value END) AS INTEGER) END) AS maxsizegib,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxIopsPerGiBReadWrite')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxIopsPerGiBReadWrite')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxIopsPerGiBReadWrite')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxIopsPerGiBReadWrite')[1].value END) AS INTEGER) END) AS maxiopspergibreadwrite,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MinIopsReadOnly')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MinIopsReadOnly')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MinIopsReadOnly')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MinIopsReadOnly')[1].value END) AS INTEGER) END) AS miniopsreadonly,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxIOps')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxIOps')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxIOps')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxIOps')[1].value END) AS INTEGER) END) AS maxiops,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MinIOpsReadWrite')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MinIOpsReadWrite')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MinIOpsReadWrite')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MinIOpsReadWrite')[1].value END) AS INTEGER) END) AS miniopsreadwrite,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MinBandwidthMBps')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MinBandwidthMBps')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MinBandwidthMBps')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MinBandwidthMBps')[1].value END) AS INTEGER) END) AS minbandwidthmbps,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxBandwidthMBpsReadOnly')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxBandwidthMBpsReadOnly')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxBandwidthMBpsReadOnly')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxBandwidthMBpsReadOnly')[1].value END) AS INTEGER) END) AS maxbandwidthmbpsreadonly,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MinIopsPerGiBReadWrite')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MinIopsPerGiBReadWrite')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MinIopsPerGiBReadWrite')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MinIopsPerGiBReadWrite')[1].value END) AS INTEGER) END) AS miniopspergibreadwrite,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MinIOSizeKiBps')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MinIOSizeKiBps')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MinIOSizeKiBps')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MinIOSizeKiBps')[1].value END) AS INTEGER) END) AS miniosizekibps,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxBandwidthMBpsPerformancePlus')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxBandwidthMBpsPerformancePlus')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxBandwidthMBpsPerformancePlus')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxBandwidthMBpsPerformancePlus')[1].value END) AS INTEGER) END) AS maxbandwidthmbpsperformanceplus,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MinBandwidthMBpsReadOnly')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MinBandwidthMBpsReadOnly')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MinBandwidthMBpsReadOnly')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MinBandwidthMBpsReadOnly')[1].value END) AS INTEGER) END) AS minbandwidthmbpsreadonly,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxValueOfMaxShares')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxValueOfMaxShares')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxValueOfMaxShares')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxValueOfMaxShares')[1].value END) AS INTEGER) END) AS maxvalueofmaxshares,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxBurstDurationInMin')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxBurstDurationInMin')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxBurstDurationInMin')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxBurstDurationInMin')[1].value END) AS INTEGER) END) AS maxburstdurationinmin,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'BurstCreditBucketSizeInGiB')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'BurstCreditBucketSizeInGiB')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'BurstCreditBucketSizeInGiB')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'BurstCreditBucketSizeInGiB')[1].value END) AS INTEGER) END) AS burstcreditbucketsizeingib,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MinBandwidthMBpsReadWrite')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MinBandwidthMBpsReadWrite')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MinBandwidthMBpsReadWrite')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MinBandwidthMBpsReadWrite')[1].value END) AS INTEGER) END) AS minbandwidthmbpsreadwrite,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxBandwidthMBpsReadWrite')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxBandwidthMBpsReadWrite')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxBandwidthMBpsReadWrite')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxBandwidthMBpsReadWrite')[1].value END) AS INTEGER) END) AS maxbandwidthmbpsreadwrite,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'PlatformFaultDomainCount')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'PlatformFaultDomainCount')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'PlatformFaultDomainCount')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'PlatformFaultDomainCount')[1].value END) AS INTEGER) END) AS platformfaultdomaincount,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MinIOps')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MinIOps')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MinIOps')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MinIOps')[1].value END) AS INTEGER) END) AS miniops,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxIOpsPerformancePlus')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxIOpsPerformancePlus')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxIOpsPerformancePlus')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxIOpsPerformancePlus')[1].value END) AS INTEGER) END) AS maxiopsperformanceplus,
        (CASE WHEN list_filter(caps, lambda e: e.name = 'BillingPartitionSizes')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'BillingPartitionSizes')[1].value END) AS billingpartitionsizes,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxBurstIops')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxBurstIops')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxBurstIops')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxBurstIops')[1].value END) AS INTEGER) END) AS maxburstiops,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MinSizeGiB')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MinSizeGiB')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MinSizeGiB')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MinSizeGiB')[1].value END) AS INTEGER) END) AS minsizegib,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxIopsPerGiBReadOnly')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxIopsPerGiBReadOnly')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxIopsPerGiBReadOnly')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxIopsPerGiBReadOnly')[1].value END) AS INTEGER) END) AS maxiopspergibreadonly,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxBandwidthMBps')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxBandwidthMBps')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxBandwidthMBps')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxBandwidthMBps')[1].value END) AS INTEGER) END) AS maxbandwidthmbps,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxIOSizeKiBps')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxIOSizeKiBps')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxIOSizeKiBps')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxIOSizeKiBps')[1].value END) AS INTEGER) END) AS maxiosizekibps,
        (CASE WHEN regexp_full_match((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxIopsReadOnly')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxIopsReadOnly')[1].value END), '[+-]?[0-9]+') THEN try_cast((CASE WHEN list_filter(caps, lambda e: e.name = 'MaxIopsReadOnly')[1].value <> 'null' THEN list_filter(caps, lambda e: e.name = 'MaxIopsReadOnly')[1].value END) AS INTEGER) END) AS maxiopsreadonly,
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
SELECT run_id, name, size, maxsizegib, maxiops, maxbandwidthmbps,
    CAST(maxiops AS DOUBLE) / maxsizegib AS iops_per_gib, CAST(maxbandwidthmbps AS DOUBLE) / maxsizegib AS mbps_per_gib, count(*) AS rows
FROM disks WHERE maxsizegib > 0 GROUP BY run_id, name, size, maxsizegib, maxiops, maxbandwidthmbps
