-- Weekly users and spend of both features per account group and path; spend means are rounded
-- half-up exactly, in integers.
WITH f AS (
  SELECT DISTINCT * FROM feature_usage WHERE source_name IS NOT NULL AND usage_date >= DATE '2025-02-01'
), a AS (SELECT DISTINCT lower(trim(source_name)) AS k, account_group FROM account_aliases),
j AS (SELECT f.*, a.account_group FROM f JOIN a ON lower(trim(f.source_name)) = a.k),
d AS (
  SELECT usage_date, account_group,
    sum(coalesce(assistant_users_t7d, 0) + coalesce(agent_users_t7d, 0)) AS users_t7d,
    sum(coalesce(assistant_users_t28d, 0) + coalesce(agent_users_t28d, 0)) AS users_t28d,
    round(sum(coalesce(assistant_t1d, 0) + coalesce(agent_t1d, 0)), 2) AS spend_t1d,
    CAST(sign(sum(coalesce(assistant_t7d, 0) + coalesce(agent_t7d, 0))) * ((2 * abs(CAST((sum(coalesce(assistant_t7d, 0) + coalesce(agent_t7d, 0))) * 100 AS HUGEINT)) + 7) // (2 * 7)) AS DECIMAL(38, 0)) / 100 AS spend_t7d,
    CAST(sign(sum(coalesce(assistant_t7d_lag28, 0))) * ((2 * abs(CAST((sum(coalesce(assistant_t7d_lag28, 0))) * 100 AS HUGEINT)) + 7) // (2 * 7)) AS DECIMAL(38, 0)) / 100 AS spend_t7d_prev,
    CAST(sign(sum(coalesce(assistant_t28d, 0) + coalesce(agent_t28d, 0))) * ((2 * abs(CAST((sum(coalesce(assistant_t28d, 0) + coalesce(agent_t28d, 0))) * 100 AS HUGEINT)) + 28) // (2 * 28)) AS DECIMAL(38, 0)) / 100 AS spend_t28d,
    CAST(sign(sum(coalesce(assistant_t28d_lag28, 0) + coalesce(agent_t28d_lag28, 0))) * ((2 * abs(CAST((sum(coalesce(assistant_t28d_lag28, 0) + coalesce(agent_t28d_lag28, 0))) * 100 AS HUGEINT)) + 28) // (2 * 28)) AS DECIMAL(38, 0)) / 100 AS spend_t28d_prev
  FROM j GROUP BY ALL
), mx AS (SELECT max(usage_date) AS n FROM feature_usage),
fs AS (
  SELECT min(usage_date) AS first_day FROM feature_usage, mx
  WHERE usage_date >= make_date(year(mx.n) - CASE WHEN month(mx.n) >= 2 THEN 0 ELSE 1 END, 2, 1)
), fyu AS (SELECT account_group, users_t28d AS fy_users FROM d, fs WHERE d.usage_date = fs.first_day),
c AS (
  SELECT * FROM daily_usage
  QUALIFY row_number() OVER (PARTITION BY account_id, usage_date ORDER BY loaded_at DESC, amount DESC, t28d DESC) = 1
), dims AS (
  SELECT DISTINCT account_group, path, region_2 FROM c
  WHERE usage_date >= DATE '2025-02-01' AND business_unit = 'Mediterranean' AND region_1 = 'Med West'
)
SELECT d.account_group, dims.path, dims.region_2, d.usage_date,
       year(d.usage_date) + CASE WHEN month(d.usage_date) >= 2 THEN 1 ELSE 0 END AS fiscal_year,
       'FY' || right(CAST(year(d.usage_date) + CASE WHEN month(d.usage_date) >= 2 THEN 1 ELSE 0 END AS VARCHAR), 2) || '-Q' ||
       CAST(CASE WHEN month(d.usage_date) IN (2,3,4) THEN 1 WHEN month(d.usage_date) IN (5,6,7) THEN 2
                 WHEN month(d.usage_date) IN (8,9,10) THEN 3 ELSE 4 END AS VARCHAR) AS quarter,
       CASE WHEN d.usage_date = mx.n THEN 'Y' ELSE 'N' END AS latest,
       d.users_t7d, d.users_t28d, coalesce(fyu.fy_users, 0) AS fy_users, d.users_t28d - coalesce(fyu.fy_users, 0) AS users_ytd,
       d.spend_t1d, d.spend_t7d, d.spend_t7d_prev, d.spend_t28d, d.spend_t28d_prev
FROM d JOIN dims USING (account_group) CROSS JOIN mx LEFT JOIN fyu USING (account_group)
WHERE dayofweek(d.usage_date) = 5 OR d.usage_date = mx.n
