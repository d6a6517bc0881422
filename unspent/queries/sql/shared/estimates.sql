-- Every cycle with the production estimate.
-- uses: usage, rates
SELECT *,
    sign(hours_booked_to_as_of_date) * sign(hours_purchased) * (
        (2 * abs(hours_booked_to_as_of_date * 1000000000)::HUGEINT + abs(hours_purchased))
        // nullif(2 * abs(hours_purchased), 0)
    ) * 0.000000001 AS utilization,
    utilization > 1 - rate AS is_above_booking_pace,
    CASE WHEN is_above_booking_pace THEN 'remaining_hours' ELSE 'global_rate' END
        AS estimation_method,
    CASE WHEN is_above_booking_pace THEN hours_remaining
        ELSE (hours_purchased - least(hours_purchased, 0)) * rate
    END::DECIMAL(28, 9) AS estimated_hours,
    estimated_hours * price_per_hour_usd AS estimated_usd
FROM usage
LEFT JOIN rates USING (as_of_date, cycle_days)
