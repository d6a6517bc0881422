-- The payments after all corrections and voids.
SELECT payment_id, student_id, payment_ts::DATE AS payment_date, payment_ts, hours::BIGINT AS hours,
    price_per_hour_usd::DECIMAL(18, 9) AS price_per_hour_usd, update_id AS last_update_id
FROM (SELECT * FROM raw_payments UNION ALL BY NAME SELECT * FROM payment_updates)
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY update_id DESC NULLS LAST) = 1
    AND voided IS NOT TRUE
