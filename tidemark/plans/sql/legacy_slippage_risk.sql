-- The older fixed 30-day slippage rules.
WITH b AS (
  SELECT use_case_id, stage_number AS s, health AS h,
         last_day(live_date) - DATE '2026-09-15' AS l, last_day(onboarding_date) - DATE '2026-09-15' AS o
  FROM use_cases WHERE stage_number BETWEEN 1 AND 5
)
SELECT use_case_id,
  CASE WHEN l BETWEEN 0 AND 30 AND s < 5 THEN 'Go live < 30 / Not U5'
       WHEN l BETWEEN 0 AND 30 AND h = 'Red' THEN 'Go live < 30 days / Red'
       WHEN l BETWEEN 0 AND 30 AND h = 'Yellow' THEN 'Go live < 30 days / Yellow' ELSE 'Ok' END AS live_text,
  CASE WHEN o BETWEEN 0 AND 30 AND s < 5 AND h = 'Red' THEN 'Onboarding < 30 / Red'
       WHEN o BETWEEN 0 AND 30 AND s < 5 AND h = 'Yellow' THEN 'Onboarding < 30 / Yellow'
       WHEN o BETWEEN 0 AND 30 AND s <= 3 THEN 'Onboarding < 30 / <=U3' ELSE 'Ok' END AS onboarding_text
FROM b
