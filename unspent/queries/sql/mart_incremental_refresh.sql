-- uses: published_mart
WITH first_usage AS (
    SELECT payment_id, p.student_id, hours::BIGINT AS hours, price_per_hour_usd,
        end_ts::DATE <= DATE '2026-04-10' AS is_closed, coalesce(sum(hours_booked), 0) AS booked
    FROM (
        SELECT *, lead(payment_ts, 1, payment_ts + INTERVAL 28 DAY)
            OVER (PARTITION BY student_id ORDER BY payment_ts, payment_id) AS end_ts
        FROM raw_payments
        WHERE payment_ts IS NOT NULL AND loaded_ts < TIMESTAMP '2026-04-11'
    ) p
    LEFT JOIN raw_lessons l
        ON l.student_id = p.student_id AND booking_ts >= payment_ts AND booking_ts < end_ts
        AND booking_ts < TIMESTAMP '2026-04-11' AND l.loaded_ts < TIMESTAMP '2026-04-11'
    GROUP BY ALL
),
first_rate AS (
    SELECT (2 * sum((2 * (greatest(0, hours - booked) * 1000000000)::HUGEINT + hours)
        // (2 * hours))
        + count(*)) // nullif(2 * count(*), 0) / 1e9 AS rate
    FROM first_usage
    WHERE is_closed AND hours > 0
),
first_mart AS (
    SELECT payment_id, if(is_closed, 'actual', 'predicted') AS previous_type,
        price_per_hour_usd * if(
            is_closed OR round(booked / nullif(hours, 0), 9) > round(1 - rate, 9),
            hours - least(hours, booked),
            (hours - least(hours, 0)) * rate
        ) AS previous_revenue
    FROM first_usage, first_rate
    WHERE is_closed
        OR student_id IN (SELECT student_id FROM raw_students
            WHERE loaded_ts < TIMESTAMP '2026-04-11')
)
SELECT * FROM published_mart LEFT JOIN first_mart USING (payment_id)
