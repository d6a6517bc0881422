SELECT student_id, min(payment_ts) AS first_payment_ts, max(payment_ts) AS last_payment_ts,
    count(*) AS payment_count, coalesce(sum(hours), 0)::BIGINT AS hours_purchased,
    coalesce(sum(hours::BIGINT * price_per_hour_usd), 0)::DECIMAL(28, 9) AS paid_usd
FROM (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY student_id ORDER BY payment_ts) AS spell
    FROM (
        SELECT *, payment_ts - INTERVAL 840 HOUR
            > lag(payment_ts) OVER (PARTITION BY student_id ORDER BY payment_ts) AS is_break
        FROM raw_payments
        WHERE student_id IS NOT NULL AND payment_ts IS NOT NULL
    )
)
GROUP BY student_id, spell
