-- Every failed hygiene check of use cases at stages 1-5, in fixed order.
WITH d AS (
  SELECT use_case_id, monthly_amount AS amount, stage_number AS s, health AS h, eval_path,
         last_day(live_date) - DATE '2026-09-15' AS l, last_day(onboarding_date) - DATE '2026-09-15' AS o,
         list_filter(coalesce(documents, []), lambda x: x.document_type = 'Evaluation Plan')[1].document_link AS ev,
         list_filter(coalesce(documents, []), lambda x: x.document_type = 'Onboarding Plan')[1].document_link AS ob
  FROM use_cases WHERE stage_number BETWEEN 1 AND 5
), c AS (
  SELECT use_case_id, list_filter([
      CASE WHEN h IS NULL THEN 'Health status not defined' END,
      CASE WHEN l < 0 THEN 'Go live date in the past' END,
      CASE WHEN o < 0 AND s < 5 THEN 'Past Onboarding date / not U5' END,
      CASE WHEN l BETWEEN 0 AND 30 AND h = 'Red' THEN 'Go live < 30 days / Red' END,
      CASE WHEN ev IS NULL AND amount >= 10000 AND s BETWEEN 2 AND 4 AND contains(eval_path, 'Guided POC')
           THEN 'Eval doc required' END,
      CASE WHEN ob IS NULL AND amount >= 10000 AND s = 4 THEN 'Onboarding doc required' END
    ], lambda x: x IS NOT NULL) AS failed_checks
  FROM d
)
SELECT use_case_id, failed_checks, len(failed_checks) > 0 AS has_hygiene_issues FROM c
