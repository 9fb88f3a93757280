-- Owners' calls, model forecasts and targets in the two newest snapshots.
WITH ao AS (SELECT owner_id, lower(email) AS email FROM owners WHERE is_active AND business_unit = 'Mediterranean' AND region_1 = 'Med West'),
c AS (
  SELECT *, dense_rank() OVER (PARTITION BY account_id IS NULL ORDER BY snapshot_date DESC) AS age
  FROM forecast_calls WHERE business_unit = 'Mediterranean' AND region_1 = 'Med West'
), t AS (SELECT *, dense_rank() OVER (ORDER BY snapshot_date DESC) AS age FROM targets),
model AS (SELECT age, account_id, quarter_end, max(model_forecast) AS m FROM c WHERE account_id IS NOT NULL AND age <= 2 GROUP BY ALL),
paths AS (SELECT DISTINCT account_id, lower(trim(x.t)) AS email FROM accounts, unnest(string_split(path, ',')) AS x(t)),
v AS (
  SELECT age, owner_id, quarter_end AS d, NULL::INT AS fy, NULL::INT AS q, 'call' AS measure, call AS value FROM c JOIN ao USING (owner_id) WHERE account_id IS NULL
  UNION ALL SELECT age, owner_id, quarter_end, NULL, NULL, 'directs_call', directs_call FROM c JOIN ao USING (owner_id) WHERE account_id IS NULL
  UNION ALL SELECT age, owner_id, quarter_end, NULL, NULL, 'weighted_projection', weighted_projection FROM c JOIN ao USING (owner_id) WHERE account_id IS NULL
  UNION ALL SELECT age, ao.owner_id, quarter_end, NULL, NULL, 'model_forecast', sum(m) FROM model JOIN paths USING (account_id) JOIN ao USING (email) GROUP BY ALL
  UNION ALL SELECT age, owner_id, NULL, fiscal_year, quarter, 'target', sum(target) FROM t JOIN ao USING (owner_id)
  WHERE account_id IS NULL AND target_type = 'Consumption' AND business_unit = 'Mediterranean' AND region_1 = 'Med West' GROUP BY ALL
), w AS (
  SELECT owner_id, coalesce(fy, year(d + INTERVAL 11 MONTH))::INT AS fiscal_year, coalesce(q, quarter(d + INTERVAL 11 MONTH))::INT AS quarter, measure,
         sum(value) FILTER (age = 2) AS prev_value, sum(value) FILTER (age = 1) AS cur_value
  FROM v WHERE value IS NOT NULL AND age <= 2 GROUP BY ALL
)
SELECT *, coalesce(cur_value, 0) - coalesce(prev_value, 0) AS change,
       CASE WHEN prev_value <> 0 THEN (coalesce(cur_value, 0) - prev_value)::DOUBLE / prev_value::DOUBLE ELSE 0 END AS change_pct FROM w
