-- Weekly activation flags of two products.
WITH c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, usage_date
                                 ORDER BY loaded_at DESC, amount DESC, t28d DESC) AS rn
    FROM daily_usage) WHERE rn = 1
), mx AS (SELECT max(usage_date) AS d FROM c),
w AS (
  SELECT c.*, replace(replace(quarter_label, '''', ''), ' ', '-') AS quarter,
         CASE WHEN usage_date = mx.d THEN 'Y' ELSE 'N' END AS latest
  FROM c, mx
  WHERE t7d > 0 AND fiscal_year >= 2026 AND business_unit = 'Mediterranean' AND region_1 = 'Med West'
    AND (dayofweek(usage_date) = 5 OR usage_date = mx.d)
), g AS (
  SELECT path, region_2, account_group, fiscal_year, quarter, usage_date, latest,
         round(sum(oltp_t28d_sum), 2) AS oltp_t28d_sum, round(sum(oltp_t28d_sum_prev), 2) AS oltp_t28d_sum_prev,
         round(sum(gateway_t28d_sum), 2) AS gateway_t28d_sum,
         round(sum(gateway_t28d_sum_prev), 2) AS gateway_t28d_sum_prev
  FROM w GROUP BY ALL
)
SELECT path, region_2, account_group, fiscal_year, quarter, usage_date, latest,
       oltp_t28d_sum, oltp_t28d_sum_prev, oltp_t28d_sum > 5000 AND oltp_t28d_sum_prev > 5000 AS oltp_activated,
       gateway_t28d_sum, gateway_t28d_sum_prev,
       gateway_t28d_sum > 5000 AND gateway_t28d_sum_prev > 5000 AS gateway_activated
FROM g
