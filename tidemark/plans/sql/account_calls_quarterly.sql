-- Account calls summed to quarters.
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
),
newest_t AS (SELECT max(snapshot_date) AS d FROM targets),
otargets AS (
  SELECT t.owner_id, t.fiscal_year, t.quarter, t.target FROM targets t JOIN ao USING (owner_id)
  WHERE t.account_id IS NULL AND t.target_type = 'Consumption' AND t.business_unit = 'Mediterranean'
    AND t.region_1 = 'Med West' AND t.snapshot_date = (SELECT d FROM newest_t)
),
atargets AS (
  SELECT a.owner_id, t.account_id, t.fiscal_year, t.quarter, t.target
  FROM targets t JOIN accounts a USING (account_id) JOIN ao ON ao.owner_id = a.owner_id
  WHERE t.account_id IS NOT NULL AND t.target_type = 'Consumption' AND t.snapshot_date = (SELECT d FROM newest_t)
),
acalls_scope AS (
  SELECT * FROM forecast_calls WHERE account_id IS NOT NULL AND business_unit = 'Mediterranean'
    AND region_1 = 'Med West'
),
mrows AS (
  SELECT account_id, quarter_end, max(model_forecast) AS m FROM acalls_scope
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM acalls_scope) GROUP BY ALL
),
atok AS (SELECT DISTINCT account_id, lower(trim(x.t)) AS tok FROM accounts, unnest(string_split(accounts.path, ',')) AS x(t)),
mroll AS (
  SELECT ao.owner_id, mrows.quarter_end, sum(mrows.m) AS model_forecast, count(*) AS accounts
  FROM mrows JOIN atok USING (account_id) JOIN ao ON ao.lemail = atok.tok GROUP BY ALL
),
ocalls_scope AS (
  SELECT * FROM forecast_calls WHERE account_id IS NULL AND business_unit = 'Mediterranean'
    AND region_1 = 'Med West'
),
ocalls AS (
  SELECT f.owner_id, f.quarter_end, coalesce(f.call, 0) AS call, 0 AS prev_call,
         coalesce(f.call_with_actuals, 0) AS call_with_actuals, coalesce(f.directs_call, 0) AS directs_call,
         coalesce(f.weighted_projection, 0) AS weighted_projection,
         coalesce(mroll.model_forecast, 0) AS model_forecast
  FROM ocalls_scope f JOIN ao USING (owner_id) LEFT JOIN mroll USING (owner_id, quarter_end)
  WHERE f.snapshot_date = (SELECT max(snapshot_date) FROM ocalls_scope)
),
acalls_all AS (SELECT * FROM forecast_calls WHERE account_id IS NOT NULL),
acalls AS (
  SELECT f.account_id, f.owner_id, f.quarter_end, any_value(a.account_name) AS account_name,
         coalesce(sum(f.call), 0) AS call, 0 AS prev_call, coalesce(sum(f.call), 0) AS directs_call,
         coalesce(sum(f.call_with_actuals), 0) AS call_with_actuals,
         coalesce(sum(f.weighted_projection), 0) AS weighted_projection,
         coalesce(max(f.model_forecast), 0) AS model_forecast
  FROM acalls_all f LEFT JOIN accounts a USING (account_id)
  WHERE f.snapshot_date = (SELECT max(snapshot_date) FROM acalls_all)
    AND f.owner_id IN (SELECT owner_id FROM ao)
  GROUP BY f.account_id, f.owner_id, f.quarter_end
),
qu AS (SELECT * FROM quarter_usage WHERE business_unit = 'Mediterranean' AND region_1 = 'Med West'),
qtok AS (SELECT DISTINCT account_id, quarter_start, lower(trim(x.t)) AS tok FROM qu, unnest(string_split(qu.path, ',')) AS x(t)),
oact AS (
  SELECT ao.owner_id, qu.quarter_start, sum(qu.amount_qtd) AS actuals, sum(qu.t7d) AS t7d, sum(qu.t28d) AS t28d
  FROM qu JOIN qtok USING (account_id, quarter_start) JOIN ao ON ao.lemail = qtok.tok GROUP BY ALL
),
aact AS (
  SELECT owner_id, account_id, quarter_start, max(account_name) AS account_name,
         coalesce(sum(amount_qtd), 0) AS actuals, coalesce(sum(t7d), 0) AS t7d, coalesce(sum(t28d), 0) AS t28d
  FROM qu WHERE owner_id IN (SELECT owner_id FROM ao) GROUP BY ALL
),
orr0 AS (
  SELECT o.owner_id, q.fiscal_year, q.quarter, q.is_closed, q.is_current, q.days_left, o.actuals, o.t7d, o.t28d,
         c.call, c.directs_call, c.weighted_projection, c.model_forecast, t.target
  FROM oact o JOIN quarters q ON o.quarter_start = q.start_date
  LEFT JOIN ocalls c ON c.owner_id = o.owner_id AND c.quarter_end = q.end_date
  LEFT JOIN otargets t ON t.owner_id = o.owner_id AND t.fiscal_year = q.fiscal_year AND t.quarter = q.quarter
),
orr1 AS (
  SELECT *, max(CASE WHEN is_current THEN t7d END) OVER (PARTITION BY owner_id) AS cur7,
            max(CASE WHEN is_current THEN t28d END) OVER (PARTITION BY owner_id) AS cur28
  FROM orr0
),
orr AS (
  SELECT owner_id, fiscal_year, quarter, actuals, target,
         CASE WHEN is_closed THEN actuals ELSE call END AS settled_call,
         CASE WHEN is_closed THEN actuals ELSE directs_call END AS settled_directs,
         model_forecast, weighted_projection,
         CASE WHEN t7d IS NOT NULL AND t7d <> 0 THEN t7d ELSE cur7 END AS rate_t7d,
         CASE WHEN t28d IS NOT NULL AND t28d <> 0 THEN t28d ELSE cur28 END AS rate_t28d,
         CASE WHEN is_closed THEN 0 ELSE (CASE WHEN t7d IS NOT NULL AND t7d <> 0 THEN t7d ELSE cur7 END) * days_left END AS left_t7d,
         CASE WHEN is_closed THEN 0 ELSE (CASE WHEN t28d IS NOT NULL AND t28d <> 0 THEN t28d ELSE cur28 END) * days_left END AS left_t28d,
         coalesce(CASE WHEN is_closed THEN actuals ELSE call END, 0) AS actuals_or_call,
         CASE WHEN days_left = 0 THEN 0.0
              ELSE coalesce(CAST(call - coalesce(actuals, 0) AS DOUBLE) / days_left, 0.0) END AS required_t7d
  FROM orr1
),
arr0 AS (
  SELECT a.owner_id, a.account_id, a.account_name, q.fiscal_year, q.quarter, q.is_closed, q.is_current, q.days_left,
         a.actuals, a.t7d, a.t28d, c.call, c.directs_call,
         coalesce(c.weighted_projection, 0) AS weighted_projection, coalesce(c.model_forecast, 0) AS model_forecast,
         coalesce(t.target, 0) AS target
  FROM aact a JOIN quarters q ON a.quarter_start = q.start_date
  LEFT JOIN acalls c ON c.owner_id = a.owner_id AND c.account_id = a.account_id AND c.quarter_end = q.end_date
  LEFT JOIN atargets t ON t.owner_id = a.owner_id AND t.account_id = a.account_id
        AND t.fiscal_year = q.fiscal_year AND t.quarter = q.quarter
),
arr1 AS (
  SELECT *, max(CASE WHEN is_current THEN t7d END) OVER (PARTITION BY owner_id, account_id) AS cur7,
            max(CASE WHEN is_current THEN t28d END) OVER (PARTITION BY owner_id, account_id) AS cur28
  FROM arr0
),
arr AS (
  SELECT owner_id, account_id, account_name, fiscal_year, quarter, actuals, target,
         CASE WHEN is_closed THEN coalesce(actuals, 0) ELSE coalesce(call, 0) END AS settled_call,
         CASE WHEN is_closed THEN coalesce(actuals, 0) ELSE coalesce(directs_call, 0) END AS settled_directs,
         model_forecast, weighted_projection,
         CASE WHEN t7d IS NOT NULL AND t7d <> 0 THEN t7d ELSE cur7 END AS rate_t7d,
         CASE WHEN t28d IS NOT NULL AND t28d <> 0 THEN t28d ELSE cur28 END AS rate_t28d,
         CASE WHEN is_closed THEN 0 ELSE (CASE WHEN t7d IS NOT NULL AND t7d <> 0 THEN t7d ELSE cur7 END) * days_left END AS left_t7d,
         CASE WHEN is_closed THEN 0 ELSE (CASE WHEN t28d IS NOT NULL AND t28d <> 0 THEN t28d ELSE cur28 END) * days_left END AS left_t28d,
         coalesce(CASE WHEN is_closed THEN actuals ELSE call END, 0) AS actuals_or_call,
         CASE WHEN days_left = 0 THEN 0.0
              ELSE coalesce(CAST(call - coalesce(actuals, 0) AS DOUBLE) / days_left, 0.0) END AS required_t7d
  FROM arr1
),
fbase AS (
  SELECT 'Org Forecast' AS view, r.owner_id, CAST(NULL AS BIGINT) AS account_id, 'All' AS account_name,
         r.fiscal_year, r.quarter, coalesce(r.actuals, 0) AS actuals, r.target, r.settled_call, r.settled_directs,
         r.model_forecast, r.weighted_projection, r.rate_t7d, r.rate_t28d, r.left_t7d, r.left_t28d,
         r.actuals_or_call, coalesce(p.increment, 0) AS increment, coalesce(p.green, 0) AS green,
         coalesce(p.yellow, 0) AS yellow, coalesce(p.red, 0) AS red, coalesce(p.unknown, 0) AS unknown,
         coalesce(p.prev_peak_sum, 0) AS prev_peak_sum, coalesce(p.is_closed, false) AS is_closed,
         coalesce(p.is_current, false) AS is_current
  FROM orr r LEFT JOIN oproj p USING (owner_id, fiscal_year, quarter)
  UNION ALL
  SELECT 'Account Forecast', r.owner_id, r.account_id, r.account_name, r.fiscal_year, r.quarter,
         coalesce(r.actuals, 0), r.target, r.settled_call, r.settled_directs, r.model_forecast,
         r.weighted_projection, r.rate_t7d, r.rate_t28d, r.left_t7d, r.left_t28d, r.actuals_or_call,
         coalesce(p.increment, 0), coalesce(p.green, 0), coalesce(p.yellow, 0), coalesce(p.red, 0),
         coalesce(p.unknown, 0), coalesce(p.prev_peak_sum, 0), coalesce(p.is_closed, false),
         coalesce(p.is_current, false)
  FROM arr r LEFT JOIN aproj p USING (owner_id, account_id, fiscal_year, quarter)
),
scen0 AS (
  SELECT *, coalesce(lag(actuals_or_call) OVER (PARTITION BY view, owner_id, account_id
                                                ORDER BY fiscal_year, quarter), 0) AS prev
  FROM fbase
),
scen AS (
  SELECT *,
    CASE WHEN prev <> 0 AND target IS NOT NULL THEN CAST(target - prev AS DOUBLE) / CAST(prev AS DOUBLE) ELSE 0.0 END AS target_growth,
    CASE WHEN is_closed THEN 0 WHEN is_current THEN left_t7d ELSE prev END AS base,
    CASE WHEN is_closed THEN 'Baseline' WHEN is_current THEN 'Baseline (T7D Projection + OG)'
         ELSE 'Baseline (previous quarter''s forecast) + OG' END AS base_caption,
    0.9 * green + 0.6 * yellow + 0.3 * red + 0.1 * unknown AS weighted_open,
    CASE WHEN is_closed THEN 0 ELSE actuals + left_t7d END AS flat_t7d,
    CASE WHEN is_closed THEN 0 ELSE actuals + left_t28d END AS flat_t28d,
    actuals + (CASE WHEN is_closed THEN 0 WHEN is_current THEN left_t7d ELSE prev END) * 1.05
      + (0.9 * green + 0.6 * yellow + 0.3 * red + 0.1 * unknown) AS best,
    actuals + (CASE WHEN is_closed THEN 0 WHEN is_current THEN left_t7d ELSE prev END) * 1.00 + 0.9 * green AS worst
  FROM scen0
)
SELECT account_id, owner_id, quarter_end, account_name, call, prev_call, directs_call,
       call_with_actuals, weighted_projection, model_forecast FROM acalls
