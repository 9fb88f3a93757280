-- Approval requests of each open use case as one text.
WITH ao AS (SELECT owner_id, lower(email) AS lemail FROM owners WHERE is_active
            AND business_unit = 'Mediterranean' AND region_1 = 'Med West'),
ouc AS (SELECT use_case_id, path FROM use_cases WHERE business_unit = 'Mediterranean' AND region_1 = 'Med West'
        AND is_incremental AND stage_number <= 5),
open_ids AS (
  SELECT DISTINCT use_case_id FROM ouc, unnest(string_split(ouc.path, ',')) AS x(t)
  WHERE lower(trim(x.t)) IN (SELECT lemail FROM ao)
), a AS (
  SELECT use_case_id,
         '<a href="https://crm.example.net/approval/' || request_id || '/view">' || name || '</a>: ' || type
           || ' - ' || owner_name || ' (' || status || ')' AS item
  FROM approvals
  WHERE business_unit = 'Mediterranean' AND region_1 = 'Med West' AND use_case_id IN (SELECT use_case_id FROM open_ids)
)
SELECT use_case_id, coalesce(string_agg(item, '. ' ORDER BY item COLLATE "binary"), '') AS summary
FROM a GROUP BY use_case_id
