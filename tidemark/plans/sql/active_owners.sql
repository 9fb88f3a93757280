-- Active owners of Mediterranean / Med West with their level label.
SELECT owner_id, email, name, level,
       CASE level WHEN 7 THEN 'AE' WHEN 6 THEN 'BU+3 Lead' WHEN 5 THEN 'BU+2 Lead'
                  WHEN 4 THEN 'BU+1 Lead' END AS level_label,
       lead_1_name, lead_1_email, lead_2_name, lead_2_email, lead_3_name, lead_3_email,
       region_2, region_3
FROM owners
WHERE is_active AND business_unit = 'Mediterranean' AND region_1 = 'Med West'
