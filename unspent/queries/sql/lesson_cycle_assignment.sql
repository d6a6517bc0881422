-- uses: cycles
SELECT lesson_id, l.student_id, booking_ts, hours_booked::DECIMAL(18, 9) AS hours_booked,
    CASE WHEN l.student_id IS NULL OR booking_ts IS NULL THEN 'incomplete'
        WHEN first_start_ts IS NULL THEN 'no_payment'
        WHEN booking_ts < first_start_ts THEN 'before_first'
        WHEN booking_ts >= last_end_ts THEN 'after_last'
        ELSE 'in_cycle'
    END AS status,
    payment_id,
    (1 + (epoch_us(booking_ts) - epoch_us(cycle_start_ts)) // 86400000000)::INT AS cycle_day,
    booking_ts::DATE <= DATE '2026-04-17' AS seen_at_snapshot
FROM raw_lessons l
LEFT JOIN cycles c
    ON c.student_id = l.student_id AND booking_ts >= cycle_start_ts AND booking_ts < cycle_end_ts
LEFT JOIN (
    SELECT student_id, min(cycle_start_ts) AS first_start_ts, max(cycle_end_ts) AS last_end_ts
    FROM cycles
    GROUP BY student_id
) span ON span.student_id = l.student_id
