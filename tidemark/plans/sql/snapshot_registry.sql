-- Newest date of each dated source.
SELECT (SELECT max(snapshot_date) FROM owners) AS owners_snapshot,
       (SELECT max(snapshot_date) FROM accounts) AS accounts_snapshot,
       (SELECT max(snapshot_date) FROM targets) AS targets_snapshot,
       (SELECT max(snapshot_date) FROM forecast_calls) AS calls_snapshot,
       (SELECT max(snapshot_date) FROM blockers) AS blockers_snapshot,
       (SELECT max(usage_date) FROM daily_usage) AS usage_date,
       (SELECT max(usage_date) FROM feature_usage) AS feature_usage_date
