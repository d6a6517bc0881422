-- The rolling backtest's scores per snapshot and, with a null date, pooled.
-- uses: predictions
SELECT as_of_date, cohort_strategy, count(*) AS payment_count,
    coalesce(sum(estimated_usd), 0) AS total_estimated_usd,
    coalesce(sum(actual_usd), 0) AS total_actual_usd,
    avg(abs_err) AS mae_usd,
    avg(err) AS mean_error_usd,
    coalesce(sum(abs_err), 0) / greatest(total_actual_usd, 1e-9) AS wape
FROM predictions
GROUP BY GROUPING SETS ((as_of_date, cohort_strategy), (cohort_strategy))
