-- uses: arrived_cycles as seen_cycles, predictions
SELECT as_of_date, cohort_strategy, count(*) AS payment_count,
    sum(estimated_usd) AS total_estimated_usd, sum(actual_usd) AS total_actual_usd,
    avg(abs_err) AS mae_usd, sum(abs_err) / nullif(sum(actual_usd), 0) AS wape
FROM predictions
WHERE actual_usd IS NOT NULL
GROUP BY ALL
