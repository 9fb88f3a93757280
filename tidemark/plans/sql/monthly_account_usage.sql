-- Monthly usage per account from the newest version of each account-day.
WITH c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, usage_date
                                 ORDER BY loaded_at DESC, amount DESC, t28d DESC) AS rn
    FROM daily_usage) WHERE rn = 1
), m AS (
  SELECT account_id, date_trunc('month', usage_date)::DATE AS month_start, sum(amount) AS amount,
         count(*) AS days, arg_max(region_3, usage_date) AS region_3
  FROM c GROUP BY ALL
)
SELECT m.account_id, m.month_start,
       year(m.month_start) + CASE WHEN month(m.month_start) >= 2 THEN 1 ELSE 0 END AS fiscal_year,
       'FY' || right(CAST(year(m.month_start) + CASE WHEN month(m.month_start) >= 2 THEN 1 ELSE 0 END AS VARCHAR), 2)
         || '-Q' || CAST(CASE WHEN month(m.month_start) IN (2,3,4) THEN 1 WHEN month(m.month_start) IN (5,6,7) THEN 2
                              WHEN month(m.month_start) IN (8,9,10) THEN 3 ELSE 4 END AS VARCHAR) AS quarter,
       m.region_3, a.owner_name, m.amount, m.days
FROM m LEFT JOIN accounts a USING (account_id)
