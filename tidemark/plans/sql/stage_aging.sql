-- Age band of days in stage.
SELECT use_case_id, days_in_stage,
       CASE WHEN days_in_stage IS NULL OR days_in_stage <= 30 THEN '0-30 days'
            WHEN days_in_stage <= 60 THEN '31-60 days' WHEN days_in_stage <= 120 THEN '61-120 days'
            ELSE '120+ days' END AS stage_age
FROM use_cases
