SELECT 'raw_payments' AS source_table, payment_id AS row_id, student_id, payment_ts AS event_ts,
    hours::DECIMAL(28, 9) AS hours, price_per_hour_usd, loaded_ts
FROM raw_payments
UNION ALL
SELECT 'raw_lessons', lesson_id, student_id, booking_ts, hours_booked, NULL, loaded_ts
FROM raw_lessons
