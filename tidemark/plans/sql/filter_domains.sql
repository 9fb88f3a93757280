-- Distinct unit and region combinations of the scope.
SELECT DISTINCT business_unit, region_1, region_2, region_3
FROM owners WHERE business_unit = 'Mediterranean' AND region_1 = 'Med West'
