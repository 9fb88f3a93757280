-- Go-live and onboarding slippage risk of use cases at stages 1-5, as of 2026-09-15.
WITH b AS (
  SELECT use_case_id, stage, stage_number AS s, health AS h,
         last_day(live_date) - DATE '2026-09-15' AS l, last_day(onboarding_date) - DATE '2026-09-15' AS o
  FROM use_cases WHERE stage_number BETWEEN 1 AND 5
), t AS (
  SELECT use_case_id,
    CASE WHEN l >= 0 AND s < 5 AND l < (5 - s) * 30 THEN 'Go live in ' || l || ' days from stage ' || stage
         WHEN l >= 0 AND s = 5 AND h IS NOT NULL AND h <> 'Green' AND l < 30
           THEN 'Go live in ' || l || ' days from stage ' || stage || ' (' || h || ')'
         ELSE 'Ok' END AS live_text,
    CASE WHEN o >= 0 AND s < 4 AND o < (4 - s) * 30 THEN 'Onboarding in ' || o || ' days from stage ' || stage
         WHEN o >= 0 AND s = 4 AND h IS NOT NULL AND h <> 'Green' AND o < 30
           THEN 'Onboarding in ' || o || ' days from stage ' || stage || ' (' || h || ')'
         ELSE 'Ok' END AS onboarding_text
  FROM b
)
SELECT use_case_id, live_text, onboarding_text, live_text <> 'Ok' AS has_live_risk,
       onboarding_text <> 'Ok' AS has_onboarding_risk,
       CASE WHEN onboarding_text <> 'Ok' THEN 'Slippage risk with onboarding date'
            WHEN live_text <> 'Ok' THEN 'Slippage risk with live date' ELSE 'No Risk' END AS slippage_label
FROM t
