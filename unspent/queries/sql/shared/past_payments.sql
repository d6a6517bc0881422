SELECT * FROM raw_payments WHERE payment_ts::DATE <= DATE '2026-02-15'
