-- One viewer's weekly adoption of the assistant feature.
WITH c AS (
  SELECT * FROM daily_usage
  QUALIFY row_number() OVER (PARTITION BY account_id, usage_date ORDER BY loaded_at DESC, amount DESC, t28d DESC) = 1
), mine AS (
  SELECT * FROM c WHERE fiscal_year >= 2026
    AND list_contains(list_transform(string_split(path, ','), lambda t: lower(trim(t))), 'ann@example.com')
), g1 AS (SELECT DISTINCT account_group FROM mine),
g2 AS (SELECT DISTINCT account_group FROM mine WHERE business_unit = 'Mediterranean' AND region_1 = 'Med West'
       AND region_2 = 'Iberia'),
f AS (
  SELECT DISTINCT * FROM feature_usage WHERE source_name IS NOT NULL
    AND year(usage_date) + CASE WHEN month(usage_date) >= 2 THEN 1 ELSE 0 END >= 2026
), a AS (SELECT DISTINCT lower(trim(source_name)) AS k, account_group FROM account_aliases),
j AS (SELECT f.*, a.account_group FROM f JOIN a ON lower(trim(f.source_name)) = a.k),
users AS (
  SELECT usage_date, account_group, sum(assistant_users_t7d) AS users_t7d, sum(assistant_users_t28d) AS users_t28d
  FROM j WHERE account_group IN (SELECT account_group FROM g1) GROUP BY ALL
), spend0 AS (
  SELECT usage_date, account_group, sum(assistant_t1d) AS spend_t1d, sum(assistant_t7d) AS spend_t7d,
         sum(assistant_t28d) AS spend_t28d, sum(assistant_t28d_lag28) AS spend_t28d_prev
  FROM j WHERE account_group IN (SELECT account_group FROM g2) GROUP BY ALL
), spend AS (
  SELECT *, lag(spend_t7d, 7) OVER (PARTITION BY account_group ORDER BY usage_date) AS spend_t7d_prev FROM spend0
), mxf AS (SELECT max(usage_date) AS n FROM feature_usage),
fs AS (
  SELECT min(usage_date) AS first_day FROM feature_usage, mxf
  WHERE usage_date >= make_date(year(mxf.n) - CASE WHEN month(mxf.n) >= 2 THEN 0 ELSE 1 END, 2, 1)
), fyu AS (SELECT account_group, users_t28d AS fy_users FROM users, fs WHERE users.usage_date = fs.first_day),
mxu AS (SELECT max(usage_date) AS n FROM users)
SELECT u.usage_date, u.account_group,
       year(u.usage_date) + CASE WHEN month(u.usage_date) >= 2 THEN 1 ELSE 0 END AS fiscal_year,
       'FY' || right(CAST(year(u.usage_date) + CASE WHEN month(u.usage_date) >= 2 THEN 1 ELSE 0 END AS VARCHAR), 2) || '-Q' ||
       CAST(CASE WHEN month(u.usage_date) IN (2,3,4) THEN 1 WHEN month(u.usage_date) IN (5,6,7) THEN 2
                 WHEN month(u.usage_date) IN (8,9,10) THEN 3 ELSE 4 END AS VARCHAR) AS quarter,
       CASE WHEN u.usage_date = mxu.n THEN 'Y' ELSE 'N' END AS latest,
       u.users_t7d, u.users_t28d, fyu.fy_users, u.users_t28d - fyu.fy_users AS users_ytd,
       s.spend_t1d, s.spend_t7d, s.spend_t7d_prev, s.spend_t28d, s.spend_t28d_prev
FROM users u CROSS JOIN mxu LEFT JOIN spend s USING (usage_date, account_group) LEFT JOIN fyu USING (account_group)
WHERE dayofweek(u.usage_date) = 5 OR u.usage_date = mxu.n
