-- uses: usage
WITH payments AS (
    SELECT u.*, greatest(0, u.hours_purchased * u.price_per_hour_usd)::DECIMAL(28, 9) AS charged,
        coalesce(
            u.hours_purchased > 0 AND again.hours_purchased = u.hours_purchased
                AND again.price_per_hour_usd = u.price_per_hour_usd
                AND again.cycle_start_ts <= u.cycle_start_ts + INTERVAL 1 HOUR,
            false
        ) AS is_surplus,
        (
            SELECT coalesce(sum(amount_usd), 0)
            FROM (SELECT DISTINCT * FROM refunds) r
            WHERE r.payment_id = u.payment_id AND refund_ts::DATE <= u.as_of_date
        ) AS own
    FROM usage u
    LEFT JOIN usage again
        ON again.student_id = u.student_id AND again.cycle_number = u.cycle_number + 1
),
grouped AS (
    SELECT *, min(if(is_surplus, NULL, cycle_number))
        OVER (PARTITION BY student_id ORDER BY cycle_number DESC) AS kept_number
    FROM payments
),
pooled AS (
    SELECT *, greatest(
        0, (sum(own) OVER chain)::DECIMAL(28, 9) + charged - sum(charged) OVER so_far
    )::DECIMAL(28, 9) AS rest
    FROM grouped
    WINDOW chain AS (PARTITION BY student_id, kept_number),
        so_far AS (PARTITION BY student_id, kept_number ORDER BY cycle_number)
)
SELECT payment_id, student_id, breakage_usd,
    if(is_surplus, least(rest, charged), rest) AS refunded_usd,
    CASE WHEN breakage_usd IS NOT NULL THEN least(refunded_usd, greatest(0, breakage_usd)) END
        AS refunded_breakage_usd,
    (breakage_usd - refunded_breakage_usd)::DECIMAL(28, 9) AS net_breakage_usd,
    (refunded_usd - refunded_breakage_usd)::DECIMAL(28, 9) AS other_refund_usd
FROM pooled
WHERE is_closed
