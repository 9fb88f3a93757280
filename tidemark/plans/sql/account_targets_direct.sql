-- Newest account-level consumption targets on the account's active direct owner.
WITH ao AS (SELECT owner_id FROM owners WHERE is_active AND business_unit = 'Mediterranean'
            AND region_1 = 'Med West')
SELECT a.owner_id, t.account_id, t.fiscal_year, t.quarter, t.target
FROM targets t JOIN accounts a USING (account_id) JOIN ao ON ao.owner_id = a.owner_id
WHERE t.account_id IS NOT NULL AND t.target_type = 'Consumption'
  AND t.snapshot_date = (SELECT max(snapshot_date) FROM targets)
