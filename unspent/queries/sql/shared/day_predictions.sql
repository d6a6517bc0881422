-- One row per scored cycle and strategy of the single backtest.
-- uses: day_cohorts
SELECT payment_id, payment_date, as_of_date, cohort_strategy, breakage_usd,
    coalesce(s.cohort_level, c.cohort_level, 'global') AS hierarchy_level,
    CASE cohort_strategy
        WHEN 'hierarchy' THEN coalesce(s.rate, c.rate, g.rate)
        WHEN 'generic_only' THEN coalesce(c.rate, g.rate)
        ELSE g.rate
    END AS chosen_rate,
    sign(hours_booked_to_as_of_date) * sign(hours_purchased) * (
        (2 * abs(hours_booked_to_as_of_date * 1000000000)::HUGEINT + abs(hours_purchased))
        // nullif(2 * abs(hours_purchased), 0)
    ) * 0.000000001 AS utilization,
    round(
        CASE WHEN utilization > 1 - chosen_rate THEN hours_remaining
            ELSE (hours_purchased - least(hours_purchased, 0)) * chosen_rate
        END::DECIMAL(28, 9) * price_per_hour_usd,
        9
    ) AS estimated_usd
FROM usage u
LEFT JOIN day_cohorts s
    ON s.cohort_level = 'specific' AND s.country_code = u.country_code AND s.persona = u.persona
    AND s.acquisition_channel = u.acquisition_channel
LEFT JOIN day_cohorts c ON c.cohort_level = 'country' AND c.country_code = u.country_code
JOIN day_cohorts g ON g.cohort_level = 'global',
    unnest(['hierarchy', 'generic_only', 'global_only']) AS strategies(cohort_strategy)
WHERE is_known AND NOT is_closed AND cycle_end_ts::DATE <= DATE '2026-04-17'
