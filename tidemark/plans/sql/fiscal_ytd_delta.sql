-- T28D change per group since the first data day of the current fiscal year.
WITH c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, usage_date
                                 ORDER BY loaded_at DESC, amount DESC, t28d DESC) AS rn
    FROM daily_usage) WHERE rn = 1
), d AS (SELECT max(usage_date) AS latest_date FROM c),
s AS (SELECT latest_date, make_date(year(latest_date) - CASE WHEN month(latest_date) >= 2 THEN 0 ELSE 1 END, 2, 1) AS fs FROM d),
b AS (SELECT min(usage_date) AS baseline_date FROM c, s WHERE usage_date >= s.fs),
l AS (SELECT account_group, sum(t28d) AS latest_t28d FROM c, d WHERE usage_date = d.latest_date GROUP BY ALL),
bb AS (SELECT account_group, sum(t28d) AS baseline_t28d FROM c, b WHERE usage_date = b.baseline_date GROUP BY ALL)
SELECT l.account_group, d.latest_date, b.baseline_date, l.latest_t28d,
       coalesce(bb.baseline_t28d, 0) AS baseline_t28d, l.latest_t28d - coalesce(bb.baseline_t28d, 0) AS delta
FROM l CROSS JOIN d CROSS JOIN b LEFT JOIN bb ON l.account_group IS NOT DISTINCT FROM bb.account_group
