-- Risk-mitigation and acceleration sections of each use case's notes.
WITH s AS (
  SELECT use_case_id,
    nullif(trim(regexp_extract(notes, '(?s)\[Risk Mitigation\](.*?)(?:\r?\n[ \t\v\f]*\r?\n|$)', 1), ' '), '') AS mitigation,
    nullif(trim(regexp_extract(notes, '(?s)\[Acceleration\](.*?)(?:\r?\n[ \t\v\f]*\r?\n|$)', 1), ' '), '') AS acceleration
  FROM use_cases
)
SELECT use_case_id, mitigation, acceleration, coalesce(mitigation, acceleration) AS manager_note FROM s
