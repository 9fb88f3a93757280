-- The serving table after the whole stream: newest version per account and day.
SELECT account_id, usage_date, amount, t7d, t28d, loaded_at
FROM daily_usage
WHERE account_id IS NOT NULL AND usage_date IS NOT NULL AND loaded_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY account_id, usage_date ORDER BY loaded_at DESC, amount DESC, t28d DESC) = 1
