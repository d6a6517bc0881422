SELECT DATE '2026-04-17' AS as_of_date, 28 AS cycle_days
