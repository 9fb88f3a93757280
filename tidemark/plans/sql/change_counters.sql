-- Change directions with defaults and up/down counters of in-scope open use cases.
WITH ch AS (
  SELECT DISTINCT c.* FROM use_case_changes c JOIN use_cases u USING (use_case_id)
  WHERE c.period = 'week' AND c.change_type <> 'no change'
    AND u.business_unit = 'Mediterranean' AND u.region_1 = 'Med West'
    AND u.quarterly_amount = c.quarterly_amount_latest AND u.stage_number = c.stage_number_latest
    AND u.live_quarter_label = c.live_quarter_label
), d AS (
  SELECT *,
    CASE WHEN stage_number_prior IS NULL OR stage_number_latest > stage_number_prior THEN 1
         WHEN stage_number_latest = stage_number_prior THEN 0 ELSE -1 END AS stage_dir,
    CASE WHEN live_date_prior IS NULL OR live_date_latest < live_date_prior THEN 1
         WHEN live_date_latest = live_date_prior THEN 0 ELSE -1 END AS date_dir,
    CASE WHEN quarterly_amount_prior IS NULL OR quarterly_amount_latest > quarterly_amount_prior THEN 1
         WHEN quarterly_amount_latest = quarterly_amount_prior THEN 0 ELSE -1 END AS amount_dir
  FROM ch
), t AS (
  SELECT use_case_id, stage_dir, date_dir, amount_dir,
    CASE WHEN stage_number_prior IS NULL THEN 'New in pipeline'
         WHEN stage_dir = 1 THEN 'Advanced from stage ' || stage_number_prior
         WHEN stage_dir = 0 THEN 'No stage change' ELSE 'Regressed from stage ' || stage_number_prior END AS stage_text,
    CASE WHEN live_date_prior IS NULL THEN 'New in pipeline'
         WHEN date_dir = 1 THEN 'Pulled forward by ' || abs(live_date_latest - live_date_prior) || ' days from ' || strftime(live_date_prior, '%Y-%m-%d')
         WHEN date_dir = 0 THEN 'No target date change'
         ELSE 'Pushed back by ' || abs(live_date_latest - live_date_prior) || ' days from ' || strftime(live_date_prior, '%Y-%m-%d') END AS date_text,
    CASE WHEN quarterly_amount_prior IS NULL THEN 'New in pipeline'
         WHEN amount_dir = 1 THEN 'Increased by $' || CAST(trunc(abs(quarterly_amount_latest - quarterly_amount_prior)) AS BIGINT) || ' per quarter'
         WHEN amount_dir = 0 THEN 'No amount change'
         ELSE 'Decreased by $' || CAST(trunc(abs(quarterly_amount_latest - quarterly_amount_prior)) AS BIGINT) || ' per quarter' END AS amount_text,
    quarterly_amount_latest - quarterly_amount_prior AS change_amount,
    CASE WHEN -1 IN (stage_dir, date_dir, amount_dir) THEN 'Negative change'
         WHEN 1 IN (stage_dir, date_dir, amount_dir) THEN 'Positive change' ELSE 'No change' END AS change_label,
    true AS found
  FROM d
), o AS (
  SELECT use_case_id FROM use_cases WHERE business_unit = 'Mediterranean' AND region_1 = 'Med West'
    AND is_incremental AND stage_number <= 5
), r AS (
  SELECT o.use_case_id,
    CASE WHEN t.found THEN t.stage_dir ELSE 0 END AS stage_dir,
    CASE WHEN t.found THEN t.date_dir ELSE 0 END AS date_dir,
    CASE WHEN t.found THEN t.amount_dir ELSE 0 END AS amount_dir,
    CASE WHEN t.found THEN t.stage_text ELSE 'No stage change' END AS stage_text,
    CASE WHEN t.found THEN t.date_text ELSE 'No target date change' END AS date_text,
    CASE WHEN t.found THEN t.amount_text ELSE 'No amount change' END AS amount_text,
    CASE WHEN t.found THEN t.change_amount ELSE 0 END AS change_amount,
    CASE WHEN t.found THEN t.change_label ELSE 'No change' END AS change_label
  FROM o LEFT JOIN t USING (use_case_id)
)
SELECT *, CASE WHEN stage_dir = 1 THEN 1 ELSE 0 END AS stage_up, CASE WHEN stage_dir = -1 THEN 1 ELSE 0 END AS stage_down,
       CASE WHEN date_dir = 1 THEN 1 ELSE 0 END AS date_up, CASE WHEN date_dir = -1 THEN 1 ELSE 0 END AS date_down,
       CASE WHEN amount_dir = 1 THEN 1 ELSE 0 END AS amount_up, CASE WHEN amount_dir = -1 THEN 1 ELSE 0 END AS amount_down
FROM r
