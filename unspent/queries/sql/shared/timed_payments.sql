SELECT * FROM raw_payments WHERE payment_ts IS NOT NULL
