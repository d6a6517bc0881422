SELECT DATE '2026-02-15' AS as_of_date, 28 AS cycle_days
