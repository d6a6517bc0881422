-- uses: usage, rates
SELECT DATE '2026-04-17' AS as_of_date, count(*) AS training_cycles,
    (SELECT rate FROM rates)::DOUBLE AS avg_pct_unbooked,
    (SELECT 1 - rate FROM rates)::DOUBLE AS expected_booking_pct,
    sum(hours_unbooked) / sum(hours_purchased) AS hours_weighted_rate
FROM usage
WHERE is_closed AND hours_purchased > 0
