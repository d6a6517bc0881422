-- uses: predictions
SELECT cohort_strategy,
    CASE WHEN cutoff_ts < cycle_start_ts THEN 'not_started'
        WHEN cutoff_ts < cycle_start_ts + INTERVAL 7 DAY THEN 'week_1'
        WHEN cutoff_ts < cycle_start_ts + INTERVAL 14 DAY THEN 'week_2'
        WHEN cutoff_ts < cycle_start_ts + INTERVAL 21 DAY THEN 'week_3'
        WHEN cutoff_ts < cycle_start_ts + INTERVAL 28 DAY THEN 'week_4'
        ELSE 'extended'
    END AS stage,
    count(*) AS payment_count,
    sum(estimated_usd) AS total_estimated_usd, sum(actual_usd) AS total_actual_usd,
    avg(abs_err) AS mae_usd, sum(abs_err) / nullif(sum(actual_usd), 0) AS wape,
    sum(estimated_usd) / nullif(sum(actual_usd), 0) AS estimate_ratio
FROM predictions
WHERE estimated_usd IS NOT NULL
GROUP BY ALL
