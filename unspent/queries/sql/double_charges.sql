-- uses: usage
SELECT u.payment_id, u.student_id, u.cycle_start_ts AS payment_ts,
    again.payment_id AS repeat_payment_id, again.cycle_start_ts AS repeat_ts,
    (u.hours_purchased * u.price_per_hour_usd)::DECIMAL(28, 9) AS charged_usd, u.breakage_usd
FROM usage u
JOIN usage again ON again.student_id = u.student_id AND again.cycle_number = u.cycle_number + 1
WHERE u.hours_purchased > 0
    AND again.hours_purchased = u.hours_purchased
    AND again.price_per_hour_usd = u.price_per_hour_usd
    AND again.cycle_start_ts <= u.cycle_start_ts + INTERVAL 1 HOUR
