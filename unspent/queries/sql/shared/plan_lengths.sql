SELECT DATE '2026-04-17' AS as_of_date, unnest([14, 21, 28, 30, 35]) AS cycle_days
