-- The eight quarters of FY26 and FY27 with state as of 2026-09-15 and days left from the newest usage date.
WITH q AS (
  SELECT fy AS fiscal_year, qn AS quarter,
         make_date(fy - 1, 2, 1) + to_months(3 * (qn - 1)) AS start_date
  FROM range(2026, 2028) t(fy), range(1, 5) s(qn)
), b AS (
  SELECT *, CAST(start_date + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS end_date,
         (SELECT max(usage_date) FROM daily_usage) AS u
  FROM q
)
SELECT CAST(fiscal_year AS INTEGER) AS fiscal_year, CAST(quarter AS INTEGER) AS quarter,
       'FY' || CAST(fiscal_year % 100 AS VARCHAR) || '-Q' || CAST(quarter AS VARCHAR) AS quarter_label,
       CAST(start_date AS DATE) AS start_date, end_date,
       CAST(end_date - CAST(start_date AS DATE) + 1 AS INTEGER) AS length_days,
       DATE '2026-09-15' > end_date AS is_closed,
       DATE '2026-09-15' BETWEEN start_date AND end_date AS is_current,
       CAST(least(greatest(end_date - u, 0), end_date - CAST(start_date AS DATE) + 1) AS INTEGER) AS days_left,
       CASE WHEN DATE '2026-09-15' > end_date THEN CAST(quarter AS INTEGER) END AS last_closed_q,
       CASE WHEN DATE '2026-09-15' BETWEEN start_date AND end_date THEN CAST(quarter AS INTEGER) ELSE 0 END
         AS current_quarter_number
FROM b
