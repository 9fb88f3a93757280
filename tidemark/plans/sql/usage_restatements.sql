-- Closed months whose usage differs between what was loaded before 2026-08-02 and everything.
WITH states AS (
  SELECT account_id, date_trunc('month', usage_date)::DATE AS month_start, amount, false AS late FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, usage_date ORDER BY loaded_at DESC, amount DESC, t28d DESC) AS rn
    FROM daily_usage WHERE loaded_at < TIMESTAMP '2026-08-02') WHERE rn = 1
  UNION ALL
  SELECT account_id, date_trunc('month', usage_date)::DATE, amount, true FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, usage_date ORDER BY loaded_at DESC, amount DESC, t28d DESC) AS rn
    FROM daily_usage) WHERE rn = 1
), sums AS (
  SELECT account_id, month_start, coalesce(sum(amount) FILTER (NOT late), 0) AS amount_before, coalesce(sum(amount) FILTER (late), 0) AS amount_after,
         count(*) FILTER (NOT late) AS days_before, count(*) FILTER (late) AS days_after
  FROM states GROUP BY ALL
)
SELECT account_id, month_start, amount_before, amount_after, amount_after - amount_before AS change, days_before, days_after
FROM sums WHERE month_start < DATE '2026-08-01' AND (amount_before <> amount_after OR days_before <> days_after)
