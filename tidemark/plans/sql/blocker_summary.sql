-- Blocker counts and one readable text per use case over every snapshot of the scope.
WITH b AS (
  SELECT * FROM blockers WHERE business_unit = 'Mediterranean' AND region_1 = 'Med West'
), items AS (
  SELECT b.use_case_id, b.type, b.issue_key, b.issue_title, b.comment, i.idea
  FROM b, unnest(CASE WHEN coalesce(len(b.ideas), 0) = 0 THEN [NULL] ELSE b.ideas END) AS i(idea)
), t AS (
  SELECT use_case_id, type, nullif(concat_ws(' - ',
      nullif('<a href="https://ideas.example.net/ideas/' || idea.reference || '" target="_blank">' || idea.reference || '</a>', ''),
      nullif(idea.name, ''),
      nullif('<a href="https://issues.example.net/issues/' || issue_key || '" target="_blank">' || issue_key || '</a>', ''),
      nullif(issue_title, ''), nullif(comment, '')), '') AS item
  FROM items
)
SELECT use_case_id,
       count(*) FILTER (WHERE type = 'Blocked' OR type IS NULL) AS blocked_count,
       count(*) FILTER (WHERE type = 'Friction') AS friction_count,
       (SELECT string_agg(DISTINCT x.item, '. ' ORDER BY x.item COLLATE "binary")
          FROM t x WHERE x.use_case_id = t.use_case_id AND x.item IS NOT NULL) AS blocker_details
FROM t GROUP BY use_case_id
