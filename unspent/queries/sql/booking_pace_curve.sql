-- uses: cycles, bookings
SELECT CASE WHEN hours <= 4 THEN 'small' WHEN hours <= 12 THEN 'medium' ELSE 'large' END
    AS plan_size,
    cycle_day, count(*) AS cycle_count, avg(booked / hours) AS avg_utilization,
    avg((booked >= hours)::INT) AS fully_booked_share
FROM (
    SELECT c.payment_id, c.hours_purchased AS hours, day_no::INT AS cycle_day,
        coalesce(sum(hours_booked) FILTER (booking_ts < c.cycle_start_ts + to_days(day_no::INT)), 0)
            AS booked
    FROM cycles c
    LEFT JOIN bookings USING (payment_id), generate_series(1, 28) AS days(day_no)
    WHERE c.is_closed AND c.hours_purchased > 0
    GROUP BY ALL
)
GROUP BY ALL
