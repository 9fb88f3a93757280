-- Quarter usage credited to every active owner listed in the path (whole tokens).
WITH ao AS (SELECT owner_id, lower(email) AS email FROM owners WHERE is_active
            AND business_unit = 'Mediterranean' AND region_1 = 'Med West'),
u AS (SELECT * FROM quarter_usage WHERE business_unit = 'Mediterranean' AND region_1 = 'Med West'),
tok AS (SELECT DISTINCT u.account_id, u.quarter_start, lower(trim(x.tok)) AS tok
        FROM u, unnest(string_split(u.path, ',')) AS x(tok))
SELECT ao.owner_id, u.quarter_start, sum(u.amount_qtd) AS actuals, sum(u.t7d) AS t7d, sum(u.t28d) AS t28d,
       sum(u.t7d_prev) AS t7d_prev, sum(u.t28d_prev) AS t28d_prev
FROM u JOIN tok USING (account_id, quarter_start) JOIN ao ON ao.email = tok.tok
GROUP BY ALL
