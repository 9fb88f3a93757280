-- Newest-snapshot blockers of the scope on use cases at stages 1-5, one row per idea.
WITH b AS (
  SELECT * FROM blockers WHERE business_unit = 'Mediterranean' AND region_1 = 'Med West'
    AND snapshot_date = (SELECT max(snapshot_date) FROM blockers)
), j AS (
  SELECT b.*, u.monthly_amount FROM b JOIN use_cases u USING (use_case_id) WHERE u.stage_number BETWEEN 1 AND 5
), e AS (
  SELECT j.*, i.idea FROM j, unnest(CASE WHEN coalesce(len(j.ideas), 0) = 0 THEN [NULL] ELSE j.ideas END) AS i(idea)
)
SELECT region_3, account_name, owner_name, use_case_id, blocker_id, blocker_name, category, type, monthly_amount,
       CASE WHEN type = 'Blocked' THEN monthly_amount ELSE 0 END AS blocked_amount,
       CASE WHEN type = 'Blocked' THEN 1 ELSE 0 END AS blocked_count,
       CASE WHEN type = 'Friction' THEN monthly_amount ELSE 0 END AS friction_amount,
       CASE WHEN type = 'Friction' THEN 1 ELSE 0 END AS friction_count,
       comment, idea.reference AS idea_reference,
       '<a href="https://ideas.example.net/ideas/' || idea.reference || '" target="_blank">' || idea.reference || '</a>' AS idea_url,
       idea.status AS idea_status
FROM e
