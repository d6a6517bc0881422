-- uses: running_hours, rates
SELECT payment_id, student_id, min(booking_ts) AS crossed_ts,
    (1 + min(epoch_us(booking_ts) - epoch_us(cycle_start_ts)) // 86400000000)::INT AS cycle_day,
    arg_min(running, booking_ts)::DECIMAL(28, 9) AS hours_at_crossing, hours_purchased
FROM running_hours
WHERE hours_purchased > 0 AND running::DECIMAL(28, 9) > hours_purchased
    * (SELECT 1 - rate FROM rates)
GROUP BY ALL
