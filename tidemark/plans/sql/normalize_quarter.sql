-- Every stored quarter-label spelling with fiscal year, quarter and standard forms.
WITH l AS (
  SELECT quarter_label AS label FROM targets UNION SELECT live_quarter_label FROM use_cases
  UNION SELECT quarter_label FROM daily_usage
), p AS (
  SELECT label, upper(trim(label)) AS u FROM l WHERE label IS NOT NULL
), y AS (
  SELECT label,
    CASE WHEN regexp_full_match(u, 'FY''[0-9]{2} Q[1-4]') THEN 2000 + CAST(substr(u, 4, 2) AS INTEGER)
         WHEN regexp_full_match(u, 'FY[0-9]{2}-Q[1-4]') OR regexp_full_match(u, 'FY[0-9]{2} Q[1-4]')
           THEN 2000 + CAST(substr(u, 3, 2) AS INTEGER)
         WHEN regexp_full_match(u, '[0-9]{4} Q[1-4]') THEN CAST(substr(u, 1, 4) AS INTEGER) END AS fiscal_year,
    CASE WHEN regexp_full_match(u, '(FY''[0-9]{2} |FY[0-9]{2}-|FY[0-9]{2} |[0-9]{4} )Q[1-4]')
         THEN CAST(right(u, 1) AS INTEGER) END AS quarter
  FROM p
)
SELECT label, fiscal_year, quarter,
       'FY' || right(CAST(fiscal_year AS VARCHAR), 2) || '-Q' || CAST(quarter AS VARCHAR) AS dash_label,
       CAST(fiscal_year AS VARCHAR) || ' Q' || CAST(quarter AS VARCHAR) AS year_label,
       CASE WHEN fiscal_year IS NOT NULL THEN fiscal_year = 2027 END AS is_current_year
FROM y
