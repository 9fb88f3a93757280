-- Evaluation velocity per architect and confirming month.
SELECT path, region_2, delivery_architect, strftime(confirming_date, '%Y-%m') AS confirming_month,
       year(confirming_date) + CASE WHEN month(confirming_date) >= 2 THEN 1 ELSE 0 END AS confirming_fiscal_year,
       'FY' || right(CAST(year(confirming_date) + CASE WHEN month(confirming_date) >= 2 THEN 1 ELSE 0 END AS VARCHAR), 2)
         || '-Q' || CAST(CASE WHEN month(confirming_date) IN (2,3,4) THEN 1 WHEN month(confirming_date) IN (5,6,7) THEN 2
                              WHEN month(confirming_date) IN (8,9,10) THEN 3 ELSE 4 END AS VARCHAR) AS confirming_quarter,
       CAST(sum(CASE WHEN days_in_evaluating = 0 THEN 1 END) AS BIGINT) AS skipped,
       CAST(sum(CASE WHEN days_in_evaluating > 0 AND days_in_evaluating <= 60 THEN 1 END) AS BIGINT) AS within_60,
       CAST(sum(CASE WHEN days_in_evaluating > 0 THEN days_in_evaluating END) AS BIGINT) AS eval_days,
       CAST(sum(CASE WHEN days_in_evaluating > 0 THEN 1 END) AS BIGINT) AS evaluated
FROM use_cases
WHERE stage_number > 3 AND delivery_architect IS NOT NULL AND business_unit = 'Mediterranean'
  AND region_1 = 'Med West'
  AND year(confirming_date) + CASE WHEN month(confirming_date) >= 2 THEN 1 ELSE 0 END >= 2026
GROUP BY ALL
