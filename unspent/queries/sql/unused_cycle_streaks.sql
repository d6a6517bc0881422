-- uses: usage
SELECT student_id, arg_min(payment_id, cycle_number) AS first_payment_id,
    min(cycle_start_ts) AS streak_start_ts, max(cycle_end_ts) AS streak_end_ts,
    count(*) AS cycle_count, sum(hours_purchased)::BIGINT AS hours_purchased,
    coalesce(sum(breakage_usd), 0)::DECIMAL(28, 9) AS breakage_usd
FROM (
    SELECT *,
        cycle_number - row_number() OVER (PARTITION BY student_id ORDER BY cycle_number) AS streak
    FROM usage
    WHERE student_id IS NOT NULL AND is_closed AND hours_purchased > 0
    AND hours_booked_in_cycle <= 0
)
GROUP BY student_id, streak
HAVING count(*) >= 2
