-- uses: usage, bookings
SELECT date_trunc('month', cycle_end_ts)::DATE AS end_month, persona, count(*) AS cycle_count,
    count(*) FILTER (late > 0) AS last_day_cycles,
    sum(hours_booked_in_cycle)::DECIMAL(28, 9) AS hours_booked,
    coalesce(sum(late), 0)::DECIMAL(28, 9) AS last_day_hours,
    coalesce(sum(
        (greatest(0, hours_purchased - hours_booked_in_cycle + coalesce(late, 0)) - hours_unbooked)
        * price_per_hour_usd
    ), 0)::DECIMAL(28, 9) AS breakage_avoided_usd
FROM usage
LEFT JOIN (
    SELECT payment_id, sum(hours_booked)::DECIMAL(28, 9) AS late
    FROM bookings
    WHERE booking_ts >= cycle_end_ts - INTERVAL 24 HOUR
    GROUP BY payment_id
) USING (payment_id)
WHERE is_closed AND hours_purchased > 0
GROUP BY ALL
