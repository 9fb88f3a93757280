-- Fiscal year (named for the year it ends in, starting 1 February) of each usage date.
WITH d AS (
  SELECT usage_date,
         year(usage_date) + CASE WHEN month(usage_date) >= 2 THEN 1 ELSE 0 END AS fy,
         CASE WHEN month(usage_date) IN (2, 3, 4) THEN 1 WHEN month(usage_date) IN (5, 6, 7) THEN 2
              WHEN month(usage_date) IN (8, 9, 10) THEN 3 ELSE 4 END AS fq,
         fiscal_year, quarter_label
  FROM daily_usage
)
SELECT usage_date, fy AS fiscal_year, fq AS fiscal_quarter,
       'FY' || lpad(CAST(fy % 100 AS VARCHAR), 2, '0') || '-Q' || CAST(fq AS VARCHAR) AS label_dash,
       'FY''' || lpad(CAST(fy % 100 AS VARCHAR), 2, '0') || ' Q' || CAST(fq AS VARCHAR) AS label_apos,
       count(*) AS rows,
       count(*) FILTER (WHERE NOT coalesce(fiscal_year = fy AND quarter_label =
            'FY''' || lpad(CAST(fy % 100 AS VARCHAR), 2, '0') || ' Q' || CAST(fq AS VARCHAR), false)) AS mismatched_rows
FROM d GROUP BY ALL
