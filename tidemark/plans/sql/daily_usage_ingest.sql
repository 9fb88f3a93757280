-- Valid daily usage rows, newest version per account and day.
WITH v AS (
  SELECT * FROM daily_usage
  WHERE account_id IS NOT NULL AND usage_date IS NOT NULL AND loaded_at IS NOT NULL
    AND usage_date <= CAST(loaded_at AS DATE)
    AND amount >= 0 AND t7d >= 0 AND t28d >= 0
)
SELECT account_id, usage_date, account_group, path, business_unit, region_1, region_2, region_3,
       fiscal_year, quarter_label, amount, t7d, t28d, loaded_at
FROM v
QUALIFY row_number() OVER (PARTITION BY account_id, usage_date ORDER BY loaded_at DESC, amount DESC, t28d DESC) = 1
