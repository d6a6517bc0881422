-- uses: predictions
SELECT as_of_date, cohort_strategy, count(*) AS payment_count, sum(actual_usd) AS total_actual_usd,
    sum(estimated_usd) AS guarded_usd,
    sum(price * hours_purchased * rate) AS unguarded_usd,
    sum(abs_err) / nullif(sum(actual_usd), 0) AS guarded_wape,
    sum(abs(price * hours_purchased * rate - actual_usd)) / nullif(sum(actual_usd), 0)
        AS unguarded_wape
FROM predictions
WHERE estimated_usd IS NOT NULL
GROUP BY ALL
