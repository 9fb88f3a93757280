-- Average T28D on the last day seen per group and quarter.
WITH c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, usage_date
                                 ORDER BY loaded_at DESC, amount DESC, t28d DESC) AS rn
    FROM daily_usage) WHERE rn = 1
), d AS (
  SELECT path, region_2, fiscal_year, account_group,
         replace(replace(quarter_label, '''', ''), ' ', '-') AS quarter, usage_date,
         -- exact half-up rounding of the mean to cents, in integers
         CAST(sign(sum(t28d)) * ((2 * abs(CAST(sum(t28d) * 100 AS HUGEINT)) + count(*)) // (2 * count(*)))
              AS DECIMAL(38, 0)) / 100 AS rate
  FROM c WHERE fiscal_year >= 2026 AND business_unit = 'Mediterranean' AND region_1 = 'Med West'
  GROUP BY ALL
)
SELECT account_group, quarter, fiscal_year, path, region_2, usage_date, rate
FROM d
QUALIFY row_number() OVER (PARTITION BY account_group, quarter
                           ORDER BY usage_date DESC, path ASC NULLS FIRST, region_2 ASC NULLS FIRST) = 1
