-- Weekly product share per group and path over consuming rows of the scope.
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
         round(sum(t7d), 2) AS t7d, round(sum(t28d), 2) AS t28d,
         round(sum(oltp_t7d), 2) AS oltp_t7d, round(sum(oltp_t28d), 2) AS oltp_t28d,
         round(sum(gateway_t7d), 2) AS gateway_t7d, round(sum(gateway_t28d), 2) AS gateway_t28d,
         round(sum(warehouse_t7d), 2) AS warehouse_t7d, round(sum(warehouse_t28d), 2) AS warehouse_t28d
  FROM w GROUP BY ALL
)
SELECT *,
  CAST(round(100 * oltp_t7d / nullif(t7d, 0), 4) AS DOUBLE) AS oltp_share_t7d,
  CAST(round(100 * oltp_t28d / nullif(t28d, 0), 4) AS DOUBLE) AS oltp_share_t28d,
  CAST(round(100 * gateway_t7d / nullif(t7d, 0), 4) AS DOUBLE) AS gateway_share_t7d,
  CAST(round(100 * gateway_t28d / nullif(t28d, 0), 4) AS DOUBLE) AS gateway_share_t28d,
  CAST(round(100 * warehouse_t7d / nullif(t7d, 0), 2) AS DOUBLE) AS warehouse_share_t7d,
  CAST(round(100 * warehouse_t28d / nullif(t28d, 0), 2) AS DOUBLE) AS warehouse_share_t28d
FROM g
