-- Increments per owner, account and quarter.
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
),
c AS (
  SELECT use_case_id, account_id, coalesce(monthly_amount, 0) AS a, onboarding_date, live_date,
         make_date(year(onboarding_date), month(onboarding_date), 15) AS on15,
         make_date(year(live_date), month(live_date), 15) AS live15,
         live_date - onboarding_date AS n
  FROM ouc
),
grid AS (
  SELECT c.*, cal.*, (SELECT u FROM uq) AS u FROM c CROSS JOIN cal
),
r1 AS (
  SELECT *,
    CASE WHEN month_end < on15 THEN 0 WHEN month_end > live15 THEN a
         WHEN n = 0 THEN NULL ELSE round(a * (month_end - on15) / n) END AS ramp,
    CASE WHEN u < on15 THEN 0 WHEN u > live15 THEN a
         WHEN n = 0 THEN NULL ELSE round(a * (u - on15) / n) END AS baseline
  FROM grid
),
r2 AS (
  SELECT *, CASE WHEN month_end < u OR month_end < on15 THEN 0 WHEN month_end > live15 THEN a - baseline
                 ELSE ramp - baseline END AS remaining
  FROM r1
),
ramp AS (
  SELECT *, CASE WHEN u > month_start THEN ramp - remaining ELSE 0 END AS realized,
         CASE WHEN onboarding_date <= month_start AND month_start <= live_date THEN 1 ELSE 0 END AS is_onboarding
  FROM r2
),
qramp AS (
  SELECT use_case_id, fiscal_year, quarter, any_value(quarter_label) AS quarter_label,
         sum(ramp) AS quarter_ramp, sum(realized) AS quarter_realized, max(ramp) AS peak
  FROM ramp GROUP BY use_case_id, fiscal_year, quarter
),
qramp2 AS (
  SELECT q.*, p.peak AS prev_peak FROM qramp q LEFT JOIN qramp p
    ON p.use_case_id = q.use_case_id
   AND p.fiscal_year * 4 + p.quarter = q.fiscal_year * 4 + q.quarter - 1
),
inc AS (
  SELECT r.use_case_id, r.account_id, r.month_start, r.fiscal_year, r.quarter, r.ramp, r.baseline,
         q.prev_peak, greatest(q.prev_peak, r.baseline) AS floor,
         coalesce(greatest(r.ramp - greatest(q.prev_peak, r.baseline), 0), 0) AS increment,
         qs.is_closed, qs.is_current
  FROM ramp r JOIN qramp2 q USING (use_case_id, fiscal_year, quarter)
  JOIN quarters qs USING (fiscal_year, quarter)
),
mi AS (
  SELECT oc.owner_id, inc.*, oc.health,
    CASE WHEN oc.health = 'Green' AND NOT inc.is_closed THEN inc.increment ELSE 0 END AS green,
    CASE WHEN oc.health = 'Yellow' AND NOT inc.is_closed THEN inc.increment ELSE 0 END AS yellow,
    CASE WHEN oc.health = 'Red' AND NOT inc.is_closed THEN inc.increment ELSE 0 END AS red,
    CASE WHEN oc.health = 'Unknown' AND NOT inc.is_closed THEN inc.increment ELSE 0 END AS unknown
  FROM open_cases oc JOIN inc USING (use_case_id)
),
aproj AS (
  SELECT owner_id, account_id, fiscal_year, quarter,
         coalesce(sum(increment), 0) AS increment, coalesce(sum(green), 0) AS green,
         coalesce(sum(yellow), 0) AS yellow, coalesce(sum(red), 0) AS red,
         coalesce(sum(unknown), 0) AS unknown, coalesce(sum(prev_peak), 0) AS prev_peak_sum,
         any_value(is_closed) AS is_closed, any_value(is_current) AS is_current
  FROM mi GROUP BY owner_id, account_id, fiscal_year, quarter
),
oproj AS (
  SELECT owner_id, fiscal_year, quarter, sum(increment) AS increment, sum(green) AS green,
         sum(yellow) AS yellow, sum(red) AS red, sum(unknown) AS unknown,
         sum(prev_peak_sum) AS prev_peak_sum, any_value(is_closed) AS is_closed,
         any_value(is_current) AS is_current
  FROM aproj GROUP BY owner_id, fiscal_year, quarter
)
SELECT * FROM aproj
