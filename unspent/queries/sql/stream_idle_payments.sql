SELECT payment_id, student_id, payment_ts, payment_ts + INTERVAL 168 HOUR AS deadline_ts,
    (hours::BIGINT * price_per_hour_usd)::DECIMAL(28, 9) AS value_usd
FROM raw_payments p
WHERE student_id IS NOT NULL AND hours > 0 AND deadline_ts::DATE <= DATE '2026-04-17'
    AND NOT EXISTS (
        SELECT 1
        FROM raw_lessons l
        WHERE l.student_id = p.student_id
            AND booking_ts >= payment_ts AND booking_ts < payment_ts + INTERVAL 168 HOUR
    )
