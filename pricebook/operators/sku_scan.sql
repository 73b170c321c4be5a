-- VM SKU records of the latest run's subscription, columns unchanged (DuckDB).
SELECT run_id, subscription_id, resource_type, name, tier, size, family, kind, capacity, costs, api_versions,
    locations, location_info, restrictions, capabilities
FROM sku_records
WHERE resource_type = 'virtualMachines'
  AND subscription_id = (SELECT subscription_id FROM refresh_runs ORDER BY started_at DESC, run_id DESC LIMIT 1)
