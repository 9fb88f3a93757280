-- Live-stage velocity per architect and go-live quarter.
SELECT path, region_2, delivery_architect,
       year(live_date) + CASE WHEN month(live_date) >= 2 THEN 1 ELSE 0 END AS live_fiscal_year,
       'FY' || right(CAST(year(live_date) + CASE WHEN month(live_date) >= 2 THEN 1 ELSE 0 END AS VARCHAR), 2)
         || '-Q' || CAST(CASE WHEN month(live_date) IN (2,3,4) THEN 1 WHEN month(live_date) IN (5,6,7) THEN 2
                              WHEN month(live_date) IN (8,9,10) THEN 3 ELSE 4 END AS VARCHAR) AS live_quarter,
       CAST(sum(CASE WHEN days_in_live = 0 THEN 1 END) AS BIGINT) AS skipped,
       CAST(sum(CASE WHEN days_in_live > 0 AND days_in_live <= 60 THEN 1 END) AS BIGINT) AS within_60,
       CAST(sum(CASE WHEN days_in_live > 0 THEN days_in_live END) AS BIGINT) AS live_days,
       CAST(sum(CASE WHEN days_in_live > 0 THEN 1 END) AS BIGINT) AS settled
FROM use_cases
WHERE stage_number = 6 AND delivery_architect IS NOT NULL AND business_unit = 'Mediterranean'
  AND region_1 = 'Med West'
  AND year(live_date) + CASE WHEN month(live_date) >= 2 THEN 1 ELSE 0 END >= 2026
GROUP BY ALL
