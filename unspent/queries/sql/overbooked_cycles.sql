-- uses: running_hours
SELECT payment_id, student_id, hours_purchased,
    sum(hours_booked)::DECIMAL(28, 9) AS hours_booked_in_cycle,
    (hours_booked_in_cycle - hours_purchased)::DECIMAL(28, 9) AS excess_hours,
    (excess_hours * price_per_hour_usd)::DECIMAL(28, 9) AS excess_usd,
    min(booking_ts) FILTER (running > hours_purchased) AS first_exceeded_ts
FROM running_hours
WHERE hours_purchased >= 0
GROUP BY payment_id, student_id, hours_purchased, price_per_hour_usd
HAVING sum(hours_booked) > hours_purchased
