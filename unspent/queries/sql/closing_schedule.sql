-- uses: estimates
SELECT *, sum(predicted_usd) OVER (ORDER BY closing_week) AS cumulative_predicted_usd
FROM (
    SELECT date_trunc('week', cycle_end_ts)::DATE AS closing_week, count(*) AS cycle_count,
        coalesce(sum(hours_remaining * price_per_hour_usd), 0)::DECIMAL(28, 9) AS at_most_usd,
        coalesce(sum(estimated_usd), 0)::DOUBLE AS predicted_usd
    FROM estimates
    WHERE is_known AND NOT is_closed
    GROUP BY ALL
)
