-- uses: backtest_day as runs, past_payments as timed_payments
-- uses: estimates, pace_estimates, student_estimates
SELECT estimator, count(*) AS payment_count,
    sum(estimated_usd) AS total_estimated_usd, sum(actual_usd) AS total_actual_usd,
    avg(abs(estimated_usd - actual_usd)) AS mae_usd,
    sum(abs(estimated_usd - actual_usd)) / nullif(sum(actual_usd), 0) AS wape,
    sum(estimated_usd) / nullif(sum(actual_usd), 0) AS estimate_ratio
FROM (
    SELECT 'production' AS estimator, payment_id, estimated_usd::DOUBLE AS estimated_usd
    FROM estimates
    WHERE is_known AND NOT is_closed AND hours_purchased > 0
    UNION ALL SELECT 'pace_aware', payment_id, estimated_breakage_usd FROM pace_estimates
    UNION ALL SELECT 'student_prior', payment_id, estimated_breakage_usd FROM student_estimates
)
JOIN (
    SELECT payment_id,
        greatest(0, hours - coalesce(sum(hours_booked), 0)) * price_per_hour_usd::DOUBLE
            AS actual_usd
    FROM (
        SELECT *, lead(payment_ts, 1, payment_ts + INTERVAL 28 DAY)
            OVER (PARTITION BY student_id ORDER BY payment_ts, payment_id) AS end_ts
        FROM raw_payments
        WHERE payment_ts IS NOT NULL
    ) p
    LEFT JOIN raw_lessons l
        ON l.student_id = p.student_id AND booking_ts >= payment_ts AND booking_ts < end_ts
    WHERE end_ts::DATE <= DATE '2026-04-17'
    GROUP BY payment_id, hours, price_per_hour_usd
) USING (payment_id)
WHERE estimated_usd IS NOT NULL
GROUP BY estimator
