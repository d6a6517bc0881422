-- The cycles that follow from only the rows that had arrived by each snapshot.
-- uses: snapshots
SELECT cutoff_ts, payment_id, p.student_id, payment_ts AS cycle_start_ts, hours AS hours_purchased,
    country_code, acquisition_channel, persona, first_subject,
    price_per_hour_usd::DOUBLE AS price,
    end_ts <= cutoff_ts AS trains,
    greatest(0, hours - coalesce(sum(hours_booked), 0)) / hours AS share,
    greatest(0, hours - coalesce(sum(hours_booked), 0))::DOUBLE AS remaining
FROM (
    SELECT *, lead(payment_ts, 1, payment_ts + INTERVAL 28 DAY) OVER (
        PARTITION BY cutoff_ts, student_id ORDER BY payment_ts, payment_id
    ) AS end_ts
    FROM raw_payments
    JOIN snapshots ON loaded_ts <= cutoff_ts AND payment_ts <= cutoff_ts
) p
JOIN raw_students s ON s.student_id = p.student_id AND s.loaded_ts <= cutoff_ts
LEFT JOIN raw_lessons l
    ON l.student_id = p.student_id AND booking_ts >= payment_ts AND booking_ts < end_ts
    AND booking_ts <= cutoff_ts AND l.loaded_ts <= cutoff_ts
WHERE hours > 0
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11
