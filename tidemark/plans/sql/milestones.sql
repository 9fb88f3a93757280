-- Ramp anchors, quarters and countdowns as of 2026-09-15.
SELECT use_case_id,
       make_date(year(onboarding_date), month(onboarding_date), 15) AS onboarding_anchor,
       make_date(year(live_date), month(live_date), 15) AS live_anchor,
       CAST(live_date - onboarding_date AS INTEGER) AS ramp_days,
       'FY' || right(CAST(year(onboarding_date) + CASE WHEN month(onboarding_date) >= 2 THEN 1 ELSE 0 END AS VARCHAR), 2)
         || '-Q' || CAST(CASE WHEN month(onboarding_date) IN (2,3,4) THEN 1 WHEN month(onboarding_date) IN (5,6,7) THEN 2
                              WHEN month(onboarding_date) IN (8,9,10) THEN 3 ELSE 4 END AS VARCHAR) AS onboarding_quarter,
       'FY' || right(CAST(year(live_date) + CASE WHEN month(live_date) >= 2 THEN 1 ELSE 0 END AS VARCHAR), 2)
         || '-Q' || CAST(CASE WHEN month(live_date) IN (2,3,4) THEN 1 WHEN month(live_date) IN (5,6,7) THEN 2
                              WHEN month(live_date) IN (8,9,10) THEN 3 ELSE 4 END AS VARCHAR) AS live_quarter,
       CAST(last_day(onboarding_date) - DATE '2026-09-15' AS INTEGER) AS days_to_onboarding,
       CAST(last_day(live_date) - DATE '2026-09-15' AS INTEGER) AS days_to_live,
       coalesce(last_day(live_date) - DATE '2026-09-15' < 0, false) AS live_in_past
FROM use_cases
