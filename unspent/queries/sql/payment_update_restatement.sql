-- uses: usage, merged_payments
WITH old_side AS (SELECT payment_id, breakage_usd FROM usage WHERE is_closed),
new_side AS (
    SELECT payment_id,
        ((hours - least(hours, coalesce(sum(hours_booked), 0))) * price_per_hour_usd)::DECIMAL(28,
            9)
            AS breakage_usd
    FROM (
        SELECT *, lead(payment_ts, 1, payment_ts + INTERVAL 28 DAY)
            OVER (PARTITION BY student_id ORDER BY payment_ts, payment_id) AS end_ts
        FROM merged_payments
        WHERE payment_ts IS NOT NULL
    ) p
    LEFT JOIN raw_lessons l
        ON l.student_id = p.student_id AND booking_ts >= payment_ts AND booking_ts < end_ts
    WHERE end_ts::DATE <= DATE '2026-04-17'
    GROUP BY payment_id, hours, price_per_hour_usd
)
SELECT payment_id,
    CASE WHEN o.payment_id IS NULL THEN 'added' WHEN n.payment_id IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_kind,
    o.breakage_usd AS old_breakage_usd,
    n.breakage_usd AS new_breakage_usd,
    (coalesce(n.breakage_usd, 0) - coalesce(o.breakage_usd, 0))::DECIMAL(28, 9) AS delta_usd,
    payment_id IN (SELECT payment_id FROM payment_updates) AS directly_updated
FROM old_side o
FULL JOIN new_side n USING (payment_id)
WHERE change_kind != 'changed' OR o.breakage_usd IS DISTINCT FROM n.breakage_usd
