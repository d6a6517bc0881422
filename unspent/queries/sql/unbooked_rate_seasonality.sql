WITH cycles AS (
    SELECT era, payment_id, student_id, hours::BIGINT AS hours, payment_ts,
        lead(payment_ts, 1, payment_ts + INTERVAL 28 DAY)
            OVER (PARTITION BY era, student_id ORDER BY payment_ts, payment_id) AS end_ts
    FROM (SELECT 1 AS era, * FROM raw_payments UNION ALL SELECT 0, * FROM archive_payments)
    WHERE payment_ts IS NOT NULL
),
closed AS (
    SELECT c.era, payment_id, payment_ts, hours, coalesce(sum(hours_booked), 0) AS booked
    FROM cycles c
    LEFT JOIN (SELECT 1 AS era, * FROM raw_lessons UNION ALL SELECT 0, * FROM archive_lessons) l
        ON l.era = c.era AND l.student_id = c.student_id
        AND booking_ts >= payment_ts AND booking_ts < end_ts
    WHERE hours > 0 AND end_ts::DATE <= DATE '2026-04-17'
    GROUP BY ALL
),
months AS (
    SELECT date_trunc('month', payment_ts + INTERVAL 14 DAY)::DATE AS month_start,
        count(*) AS cycle_count,
        avg((2 * (greatest(0, hours - booked) * 1000000000)::HUGEINT + hours) // (2 * hours)) / 1e9
            AS month_rate
    FROM closed
    GROUP BY ALL
),
trends AS (
    SELECT m.month_start, m.cycle_count, m.month_rate,
        CASE WHEN count(*) = 13 THEN sum(
            near.month_rate * if(abs(date_diff('month', m.month_start, near.month_start)) = 6, 1, 2)
        ) / 24 END AS trend_rate
    FROM months m
    JOIN months near ON abs(date_diff('month', m.month_start, near.month_start)) <= 6
    GROUP BY ALL
)
SELECT *, month_rate / nullif(seasonal_index, 0) AS adjusted_rate
FROM (
    SELECT *, avg(month_rate / nullif(trend_rate, 0)) OVER (PARTITION BY month(month_start))
        AS seasonal_index
    FROM trends
)
