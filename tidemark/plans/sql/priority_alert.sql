-- The first matching alert rule of use cases at stages 1-5.
WITH b AS (
  SELECT use_case_id, stage_number AS s, health AS h,
         last_day(live_date) - DATE '2026-09-15' AS l, last_day(onboarding_date) - DATE '2026-09-15' AS o
  FROM use_cases WHERE stage_number BETWEEN 1 AND 5
), a AS (
  SELECT use_case_id, CASE
    WHEN l < 0 THEN 'Hygiene|Go live date in the past'
    WHEN h IS NULL THEN 'Hygiene|Health status not defined'
    WHEN o < 0 AND s < 5 THEN 'Hygiene|Past Onboarding date / not U5'
    WHEN l < 30 AND s < 5 THEN 'Warning|Go live < 30 / Not U5'
    WHEN l < 30 AND h = 'Red' THEN 'Warning|Go live < 30 days / Red'
    WHEN l < 30 AND h = 'Yellow' THEN 'Warning|Go live < 30 days / Yellow'
    WHEN l < 30 THEN 'Warning|Go live < 30'
    WHEN o BETWEEN 0 AND 30 AND s < 5 AND h = 'Red' THEN 'Warning|Onboarding < 30 / Red'
    WHEN o BETWEEN 0 AND 30 AND s < 5 AND h = 'Yellow' THEN 'Warning|Onboarding < 30 / Yellow'
    WHEN o BETWEEN 0 AND 30 AND s <= 3 THEN 'Warning|Onboarding < 30 / <=U3'
    WHEN o BETWEEN 0 AND 30 AND s = 4 THEN 'Warning|Onboarding < 30 / U4'
    WHEN l < 60 AND s = 5 THEN 'Opportunity|Go live < 60 / U5'
    WHEN o BETWEEN 0 AND 60 AND s BETWEEN 2 AND 3 THEN 'Opportunity|Tech win to accelerate'
  END AS x FROM b
)
SELECT use_case_id, split_part(x, '|', 1) AS category, split_part(x, '|', 2) AS message FROM a
