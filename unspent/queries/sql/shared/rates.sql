-- The global rate of each run that has training cycles.
-- uses: usage
SELECT as_of_date, cycle_days,
    (((2 * sum(share_billionths) + count(*)) // (2 * count(*))) * 0.000000001)::DECIMAL(18, 9)
        AS rate
FROM usage
WHERE is_closed AND hours_purchased > 0
GROUP BY ALL
