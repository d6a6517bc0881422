SELECT payment_ts::DATE AS payment_date, payment_id, student_id, payment_ts, hours::BIGINT AS hours,
    price_per_hour_usd::DECIMAL(18, 9) AS price_per_hour_usd
FROM raw_payments
