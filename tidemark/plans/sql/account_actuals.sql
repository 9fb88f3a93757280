-- Quarter usage per account and its active direct owner, with territory regions.
WITH ao AS (SELECT owner_id FROM owners WHERE is_active AND business_unit = 'Mediterranean'
            AND region_1 = 'Med West')
SELECT u.owner_id, u.account_id, u.quarter_start, max(u.account_name) AS account_name,
       coalesce(sum(u.amount_qtd), 0) AS actuals, coalesce(sum(u.t7d), 0) AS t7d,
       coalesce(sum(u.t28d), 0) AS t28d, coalesce(sum(u.t7d_prev), 0) AS t7d_prev,
       coalesce(sum(u.t28d_prev), 0) AS t28d_prev,
       any_value(a.parent_3) AS territory_unit, any_value(a.parent_2) AS territory_region_1,
       any_value(a.parent_1) AS territory_region_2, any_value(a.parent_0) AS territory_region_3
FROM quarter_usage u JOIN ao USING (owner_id) LEFT JOIN accounts a USING (account_id)
WHERE u.business_unit = 'Mediterranean' AND u.region_1 = 'Med West'
GROUP BY u.owner_id, u.account_id, u.quarter_start
