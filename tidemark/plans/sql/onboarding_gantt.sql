-- Open use case by month between onboarding and go-live.
WITH 
ao AS (
  SELECT owner_id, email, lower(email) AS lemail FROM owners
  WHERE is_active AND business_unit = 'Mediterranean' AND region_1 = 'Med West'
),
uq AS (SELECT max(usage_date) AS u FROM daily_usage),
months AS (
  SELECT CAST(DATE '2025-02-01' + to_months(CAST(i AS INTEGER)) AS DATE) AS month_start FROM range(24) t(i)
),
cal AS (
  SELECT month_start, last_day(month_start) AS month_end, (year(month_start) + CASE WHEN month(month_start) >= 2 THEN 1 ELSE 0 END) AS fiscal_year,
         (CASE WHEN month(month_start) IN (2,3,4) THEN 1 WHEN month(month_start) IN (5,6,7) THEN 2 WHEN month(month_start) IN (8,9,10) THEN 3 ELSE 4 END) AS quarter, ('FY' || right(CAST((year(month_start) + CASE WHEN month(month_start) >= 2 THEN 1 ELSE 0 END) AS VARCHAR), 2) || '-Q' || CAST((CASE WHEN month(month_start) IN (2,3,4) THEN 1 WHEN month(month_start) IN (5,6,7) THEN 2 WHEN month(month_start) IN (8,9,10) THEN 3 ELSE 4 END) AS VARCHAR)) AS quarter_label
  FROM months
),
quarters AS (
  SELECT fiscal_year, quarter, min(month_start) AS start_date, max(month_end) AS end_date,
         DATE '2026-09-15' > max(month_end) AS is_closed,
         DATE '2026-09-15' BETWEEN min(month_start) AND max(month_end) AS is_current,
         least(greatest(max(month_end) - (SELECT u FROM uq), 0), max(month_end) - min(month_start) + 1) AS days_left
  FROM cal GROUP BY fiscal_year, quarter
),
ouc AS (
  SELECT * FROM use_cases
  WHERE business_unit = 'Mediterranean' AND region_1 = 'Med West' AND is_incremental AND stage_number <= 5
),
uctok AS (
  SELECT DISTINCT use_case_id, lower(trim(x.t)) AS tok FROM ouc, unnest(string_split(ouc.path, ',')) AS x(t)
),
bitems AS (
  SELECT use_case_id, type, CASE WHEN coalesce(len(ideas), 0) = 0 THEN 1 ELSE len(ideas) END AS n
  FROM blockers WHERE business_unit = 'Mediterranean' AND region_1 = 'Med West'
),
bsum AS (
  SELECT use_case_id, sum(CASE WHEN type = 'Blocked' OR type IS NULL THEN n ELSE 0 END) AS blocked_count,
         sum(CASE WHEN type = 'Friction' THEN n ELSE 0 END) AS friction_count
  FROM bitems GROUP BY use_case_id
),
open_cases AS (
  SELECT ao.owner_id, ao.email AS owner_email, ouc.use_case_id, ouc.account_id, ouc.stage_number,
         coalesce(ouc.health, 'Unknown') AS health, coalesce(ouc.monthly_amount, 0) AS monthly_amount,
         coalesce(ouc.partner, 'No') AS partner, coalesce(ouc.delivery_architect, 'No') AS delivery_architect,
         CAST(coalesce(bsum.blocked_count, 0) AS BIGINT) AS blocked_count,
         CAST(coalesce(bsum.friction_count, 0) AS BIGINT) AS friction_count
  FROM ouc JOIN uctok USING (use_case_id) JOIN ao ON ao.lemail = uctok.tok
  LEFT JOIN bsum USING (use_case_id)
)
SELECT ouc.use_case_id, cal.month_start, cal.quarter_label, ouc.name, ouc.account_name,
       coalesce(ouc.health, 'Unknown') AS health, ouc.monthly_amount
FROM ouc JOIN cal ON ouc.onboarding_date <= cal.month_start AND cal.month_start <= ouc.live_date
