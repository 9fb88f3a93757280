-- Open use-case value and count per consuming account, go-live quarter and product.
WITH c AS (
  SELECT * FROM daily_usage
  QUALIFY row_number() OVER (PARTITION BY account_id, usage_date ORDER BY loaded_at DESC, amount DESC, t28d DESC) = 1
), consuming AS (
  SELECT DISTINCT account_id, account_group, path, region_2 FROM c
  WHERE fiscal_year >= 2026 AND t7d > 0 AND business_unit = 'Mediterranean' AND region_1 = 'Med West'
), u AS (
  SELECT account_id, live_quarter_label, coalesce(quarterly_amount, 0) AS qa,
         list_transform(string_split(products, ','), lambda t: trim(t)) AS ps,
         2000 + CAST(substr(upper(trim(live_quarter_label)), 3, 2) AS INTEGER) AS fy,
         CAST(right(trim(live_quarter_label), 1) AS INTEGER) AS q
  FROM use_cases WHERE stage_number <= 5 AND live_quarter_label IS NOT NULL
), p AS (
  SELECT account_id, live_quarter_label, any_value(fy) AS fy, any_value(q) AS q,
    sum(CASE WHEN list_contains(ps, 'warehouse') THEN qa ELSE 0 END) AS warehouse_value,
    count(*) FILTER (WHERE list_contains(ps, 'warehouse')) AS warehouse_count,
    sum(CASE WHEN list_contains(ps, 'oltp') THEN qa ELSE 0 END) AS oltp_value,
    count(*) FILTER (WHERE list_contains(ps, 'oltp')) AS oltp_count,
    sum(CASE WHEN list_contains(ps, 'gateway') THEN qa ELSE 0 END) AS gateway_value,
    count(*) FILTER (WHERE list_contains(ps, 'gateway')) AS gateway_count,
    sum(CASE WHEN list_contains(ps, 'ml') THEN qa ELSE 0 END) AS ml_value,
    count(*) FILTER (WHERE list_contains(ps, 'ml')) AS ml_count,
    sum(CASE WHEN list_contains(ps, 'apps') THEN qa ELSE 0 END) AS apps_value,
    count(*) FILTER (WHERE list_contains(ps, 'apps')) AS apps_count
  FROM u WHERE fy >= 2027 GROUP BY account_id, live_quarter_label
)
SELECT c.account_id, c.account_group, c.path, c.region_2,
       CAST(p.fy AS VARCHAR) || ' Q' || CAST(p.q AS VARCHAR) AS quarter,
       p.warehouse_value, p.warehouse_count, p.oltp_value, p.oltp_count, p.gateway_value, p.gateway_count,
       p.ml_value, p.ml_count, p.apps_value, p.apps_count, p.fy = 2027 AS is_current_year
FROM consuming c LEFT JOIN p USING (account_id)
