SELECT run_day::DATE AS as_of_date, 28 AS cycle_days
FROM generate_series(DATE '2026-03-20', DATE '2026-04-17', INTERVAL 7 DAY) AS weeks(run_day)
