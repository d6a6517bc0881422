SELECT last_day(first_day) AS as_of_date, 28 AS cycle_days
FROM generate_series(DATE '2025-04-01', DATE '2026-03-01', INTERVAL 1 MONTH) AS months(first_day)
