-- uses: usage, rates
SELECT payment_id, student_id, coalesce(n, 0) AS history_cycles,
    (2 * rate + coalesce(shares, 0)) / (2 + history_cycles) AS posterior_rate,
    if(rate IS NULL, NULL, least(hours_remaining, hours_purchased * posterior_rate))
        AS estimated_unbooked_hours,
    estimated_unbooked_hours * price_per_hour_usd AS estimated_breakage_usd
FROM usage
LEFT JOIN rates USING (as_of_date)
LEFT JOIN (
    SELECT student_id, count(*) AS n, sum(pct_unbooked) AS shares
    FROM usage
    WHERE is_closed AND hours_purchased > 0
    GROUP BY student_id
) USING (student_id)
WHERE is_known AND NOT is_closed AND hours_purchased > 0
