-- Paths rebuilt by walking manager links to the top, compared with stored paths.
WITH RECURSIVE walk(owner_id, cur_id, chain, seen, done) AS (
  SELECT owner_id, owner_id, [email], [owner_id], false FROM owners
  UNION ALL
  SELECT w.owner_id, m.owner_id, list_append(w.chain, m.email), list_append(w.seen, m.owner_id), false
  FROM walk w JOIN owners c ON c.owner_id = w.cur_id JOIN owners m ON m.owner_id = c.manager_id
  WHERE NOT list_contains(w.seen, m.owner_id)
), longest AS (
  SELECT owner_id, arg_max(chain, len(chain)) AS chain FROM walk GROUP BY owner_id
)
SELECT l.owner_id, array_to_string(l.chain, ',') AS built_path, CAST(len(l.chain) - 1 AS INTEGER) AS depth,
       l.chain[len(l.chain)] AS top_email,
       CASE WHEN o.path IS NOT NULL THEN list_transform(string_split(o.path, ','), lambda t: trim(t)) = l.chain END
         AS path_matches
FROM longest l JOIN owners o USING (owner_id)
