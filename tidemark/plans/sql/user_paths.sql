-- Seller and architect visibility rows of the scope.
SELECT DISTINCT 'seller' AS kind, email, name, region_2, path
FROM owners
WHERE is_seller AND is_active AND business_unit = 'Mediterranean' AND region_1 = 'Med West'
UNION ALL
SELECT DISTINCT 'architect', trim(split_part(architect_path, ',', 1)), NULL, NULL, architect_path
FROM accounts
WHERE architect_path IS NOT NULL AND business_unit = 'Mediterranean' AND region_1 = 'Med West'
