-- One row per snapshot, scored cycle and strategy of the rolling backtest.
-- uses: seen_cycles, usage
SELECT cutoff_ts::DATE AS as_of_date, r.*, cohort_strategy,
    CASE cohort_strategy
        WHEN 'hierarchy' THEN coalesce(specific_rate, country_rate, global_rate)
        WHEN 'generic_only' THEN coalesce(country_rate, global_rate)
        ELSE global_rate
    END AS rate,
    price * least(remaining, r.hours_purchased * rate) AS estimated_usd,
    breakage_usd::DOUBLE AS actual_usd,
    if(abs(estimated_usd - actual_usd) < 1e-6, 0, estimated_usd - actual_usd) AS err,
    abs(err) AS abs_err
FROM (
    SELECT *,
        avg(share) FILTER (trains AND country_code || persona || acquisition_channel IS NOT NULL)
            OVER (PARTITION BY cutoff_ts, country_code, persona, acquisition_channel)
                AS specific_rate,
        avg(share) FILTER (trains AND country_code IS NOT NULL)
            OVER (PARTITION BY cutoff_ts, country_code) AS country_rate,
        avg(share) FILTER (trains) OVER (PARTITION BY cutoff_ts) AS global_rate
    FROM seen_cycles
) r
JOIN usage USING (payment_id),
    unnest(['hierarchy', 'generic_only', 'global_only']) AS strategies(cohort_strategy)
WHERE NOT trains AND global_rate IS NOT NULL AND cycle_end_ts <= TIMESTAMP '2026-04-17'
