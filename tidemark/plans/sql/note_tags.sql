-- Key technical win flag and planned technical-win date.
SELECT use_case_id, contains(notes, '#keytechwin') AS is_keytechwin,
       CAST(try_strptime(nullif(regexp_extract(notes, '#planned_tech_win_date\s+(\d{1,2}-[A-Z]{3}-\d{4})', 1), ''),
                         '%d-%b-%Y') AS DATE) AS planned_techwin_date
FROM use_cases
