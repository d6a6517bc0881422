-- uses: usage, bookings
WITH break_rates AS (
    SELECT day_no, sum(hours_unbooked) / nullif(sum(greatest(0, hours - booked)), 0) AS rate
    FROM (
        SELECT payment_id, u.hours_purchased AS hours, hours_unbooked, day_no,
            coalesce(sum(hours_booked) FILTER (booking_ts::DATE - u.payment_date <= day_no), 0)
                AS booked
        FROM usage u
        LEFT JOIN bookings USING (payment_id), range(28) AS days(day_no)
        WHERE u.is_closed AND u.hours_purchased > 0
        GROUP BY ALL
    )
    GROUP BY day_no
)
SELECT payment_id, student_id, least(as_of_date - payment_date, 27)::INT AS days_elapsed,
    hours_remaining, least(coalesce(rate, 0), 1) AS break_rate,
    hours_remaining * break_rate AS estimated_unbooked_hours,
    estimated_unbooked_hours * price_per_hour_usd AS estimated_breakage_usd
FROM usage
LEFT JOIN break_rates ON day_no = least(as_of_date - payment_date, 27)
WHERE is_known AND NOT is_closed AND hours_purchased > 0 AND payment_date <= as_of_date
