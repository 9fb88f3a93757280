-- Newest owner-level consumption targets of active owners in scope.
WITH ao AS (SELECT owner_id FROM owners WHERE is_active AND business_unit = 'Mediterranean'
            AND region_1 = 'Med West')
SELECT t.owner_id, t.fiscal_year, t.quarter,
       'FY''' || right(CAST(t.fiscal_year AS VARCHAR), 2) || ' Q' || CAST(t.quarter AS VARCHAR) AS quarter_label,
       t.target
FROM targets t JOIN ao USING (owner_id)
WHERE t.account_id IS NULL AND t.target_type = 'Consumption' AND t.business_unit = 'Mediterranean'
  AND t.region_1 = 'Med West' AND t.snapshot_date = (SELECT max(snapshot_date) FROM targets)
