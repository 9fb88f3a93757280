-- Records of the forecast's sources per quarter, and those that no active owner of the scope receives.
WITH ao AS (SELECT owner_id, lower(email) AS email FROM owners WHERE is_active AND business_unit = 'Mediterranean' AND region_1 = 'Med West'),
records AS (
  SELECT 'usage by path' AS source, quarter_start AS d, NULL::INT AS fy, NULL::INT AS q, amount_qtd AS amount, true AS by_path, path, owner_id
  FROM quarter_usage WHERE business_unit = 'Mediterranean' AND region_1 = 'Med West'
  UNION ALL SELECT 'usage by owner', quarter_start, NULL, NULL, amount_qtd, false, path, owner_id
  FROM quarter_usage WHERE business_unit = 'Mediterranean' AND region_1 = 'Med West'
  UNION ALL SELECT 'targets', NULL, fiscal_year, quarter, target, false, NULL, owner_id
  FROM targets WHERE business_unit = 'Mediterranean' AND region_1 = 'Med West' AND account_id IS NULL AND target_type = 'Consumption'
    AND snapshot_date = (SELECT max(snapshot_date) FROM targets)
  UNION ALL SELECT 'calls', quarter_end, NULL, NULL, call, false, NULL, owner_id
  FROM forecast_calls WHERE business_unit = 'Mediterranean' AND region_1 = 'Med West' AND account_id IS NULL AND snapshot_date =
    (SELECT max(snapshot_date) FROM forecast_calls WHERE business_unit = 'Mediterranean' AND region_1 = 'Med West' AND account_id IS NULL)
  UNION ALL SELECT 'use cases', live_date, NULL, NULL, quarterly_amount, true, path, owner_id
  FROM use_cases WHERE business_unit = 'Mediterranean' AND region_1 = 'Med West' AND is_incremental AND stage_number <= 5
), judged AS (
  SELECT *, coalesce(amount, 0) AS a, coalesce(CASE WHEN by_path
    THEN list_has_any(list_transform(string_split(path, ','), lambda t: lower(trim(t))), (SELECT list(email) FROM ao))
    ELSE list_contains((SELECT list(owner_id) FROM ao), owner_id) END, false) AS reached FROM records
)
SELECT source, coalesce(fy, year(d + INTERVAL 11 MONTH))::INT AS fiscal_year, coalesce(q, quarter(d + INTERVAL 11 MONTH))::INT AS quarter,
       count(*) AS records, sum(a) AS amount, count(*) FILTER (NOT reached) AS unreached_records, coalesce(sum(a) FILTER (NOT reached), 0) AS unreached_amount
FROM judged GROUP BY ALL
