-- FY27 against FY26 per region and account owner.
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
  SELECT m.*, a.owner_name, year(ms) + CASE WHEN month(ms) >= 2 THEN 1 ELSE 0 END AS fy
  FROM m LEFT JOIN accounts a USING (account_id)
), g AS (
  SELECT region_3, owner_name,
         coalesce(sum(amount) FILTER (WHERE fy = 2026), 0) AS prev_amount,
         coalesce(sum(amount) FILTER (WHERE fy = 2027), 0) AS cur_amount
  FROM f WHERE fy IN (2026, 2027) GROUP BY ALL
)
SELECT region_3, owner_name, prev_amount, cur_amount, cur_amount - prev_amount AS increment,
       CASE WHEN prev_amount <> 0 THEN CAST(cur_amount - prev_amount AS DOUBLE) / CAST(prev_amount AS DOUBLE) END AS growth
FROM g
