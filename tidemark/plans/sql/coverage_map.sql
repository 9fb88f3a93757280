-- Architect paths covering each seller of the scope.
SELECT DISTINCT a.architect_path, o.email AS seller_email, o.name AS seller_name,
       o.business_unit, o.region_1, o.region_2
FROM accounts a JOIN owners o ON a.owner_id = o.owner_id
WHERE a.architect_path IS NOT NULL AND o.business_unit = 'Mediterranean' AND o.region_1 = 'Med West'
