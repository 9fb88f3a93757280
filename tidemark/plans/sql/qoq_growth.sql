-- FY27-Q2 against FY27-Q1 per account.
WITH c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, usage_date
                                 ORDER BY loaded_at DESC, amount DESC, t28d DESC) AS rn
    FROM daily_usage) WHERE rn = 1
), m AS (
  SELECT account_id, date_trunc('month', usage_date) AS ms, sum(amount) AS amount,
         arg_max(region_3, usage_date) AS region_3
  FROM c GROUP BY ALL
), f AS (
  SELECT m.*, a.owner_name,
         'FY' || right(CAST(year(ms) + CASE WHEN month(ms) >= 2 THEN 1 ELSE 0 END AS VARCHAR), 2) || '-Q' ||
         CAST(CASE WHEN month(ms) IN (2,3,4) THEN 1 WHEN month(ms) IN (5,6,7) THEN 2
                   WHEN month(ms) IN (8,9,10) THEN 3 ELSE 4 END AS VARCHAR) AS q
  FROM m LEFT JOIN accounts a USING (account_id)
), g AS (
  SELECT account_id,
         arg_max(region_3, ms) AS region_3, arg_max(owner_name, ms) AS owner_name,
         coalesce(sum(amount) FILTER (WHERE q = 'FY27-Q1'), 0) AS prev_amount,
         coalesce(sum(amount) FILTER (WHERE q = 'FY27-Q2'), 0) AS cur_amount
  FROM f WHERE q IN ('FY27-Q1', 'FY27-Q2') GROUP BY ALL
)
SELECT account_id, region_3, owner_name, prev_amount, cur_amount, cur_amount - prev_amount AS increment,
       CASE WHEN prev_amount <> 0 THEN CAST(cur_amount - prev_amount AS DOUBLE) / CAST(prev_amount AS DOUBLE) END AS growth
FROM g
