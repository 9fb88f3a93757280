-- Evaluation and onboarding document links and whether a missing evaluation document is required.
WITH d AS (
  SELECT use_case_id, monthly_amount, stage_number, eval_path,
         list_filter(coalesce(documents, []), lambda x: x.document_type = 'Evaluation Plan')[1].document_link AS ev,
         len(list_filter(coalesce(documents, []), lambda x: x.document_type = 'Evaluation Plan')) AS nev,
         list_filter(coalesce(documents, []), lambda x: x.document_type = 'Onboarding Plan')[1].document_link AS ob,
         len(list_filter(coalesce(documents, []), lambda x: x.document_type = 'Onboarding Plan')) AS nob
  FROM use_cases
), l AS (
  SELECT *, CASE WHEN nev > 0 AND ev IS NOT NULL THEN '<a href="' || ev || '" target="_blank">Eval Doc</a>' END AS eval_link,
            CASE WHEN nob > 0 AND ob IS NOT NULL THEN '<a href="' || ob || '" target="_blank">Onboarding Doc</a>' END AS onboarding_link
  FROM d
)
SELECT use_case_id, eval_link, onboarding_link,
       CASE WHEN eval_link IS NOT NULL THEN eval_link
            WHEN monthly_amount >= 10000 AND stage_number BETWEEN 2 AND 4 AND contains(eval_path, 'Guided POC') THEN 'Required'
            WHEN eval_path IS NULL THEN 'Unknown' ELSE 'Not Required' END AS eval_status
FROM l
