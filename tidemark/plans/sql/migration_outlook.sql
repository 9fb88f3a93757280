-- Total and migration-only quarterly value by go-live quarter.
SELECT path, region_2, account_group,
       year(live_date) + CASE WHEN month(live_date) >= 2 THEN 1 ELSE 0 END AS live_fiscal_year,
       live_quarter_label AS live_quarter,
       round(sum(quarterly_amount), 2) AS total,
       round(sum(CASE WHEN is_migration THEN quarterly_amount ELSE 0 END), 2) AS migration,
       count(*) AS use_cases
FROM use_cases
WHERE stage_number <= 6 AND is_incremental AND business_unit = 'Mediterranean' AND region_1 = 'Med West'
  AND year(live_date) + CASE WHEN month(live_date) >= 2 THEN 1 ELSE 0 END >= 2026
GROUP BY ALL
