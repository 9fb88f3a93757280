-- Territory regions of each account whose territory unit is Mediterranean.
SELECT account_id, territory_name, parent_3 AS territory_unit, parent_2 AS territory_region_1,
       parent_1 AS territory_region_2, parent_0 AS territory_region_3,
       business_unit AS owner_unit, region_1 AS owner_region_1,
       coalesce(parent_3 = business_unit AND parent_2 = region_1 AND parent_1 = region_2
                AND parent_0 = region_3, false) AS agrees
FROM accounts WHERE parent_3 = 'Mediterranean'
