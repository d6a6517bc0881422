SELECT payment_id, student_id, payment_ts, lag(payment_id) OVER in_order AS previous_payment_id,
    ((epoch_us(payment_ts) - epoch_us(lag(payment_ts) OVER in_order)) * 0.000001)::DECIMAL(28, 9)
        AS gap_seconds,
    CASE WHEN gap_seconds = 0 THEN 'simultaneous' WHEN gap_seconds < 28 * 86400 THEN 'early'
        ELSE 'late'
    END AS kind
FROM raw_payments
WHERE student_id IS NOT NULL AND payment_ts IS NOT NULL
WINDOW in_order AS (PARTITION BY student_id ORDER BY payment_ts, payment_id)
QUALIFY gap_seconds != 28 * 86400
