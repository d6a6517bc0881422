-- uses: day_predictions
SELECT payment_id, as_of_date AS backtest_as_of_date, hierarchy_level,
    breakage_usd AS actual_breakage_usd,
    max(estimated_usd) FILTER (cohort_strategy = 'hierarchy')::DOUBLE AS hierarchy_estimated_usd,
    max(estimated_usd) FILTER (cohort_strategy = 'generic_only')::DOUBLE
        AS generic_only_estimated_usd,
    max(estimated_usd) FILTER (cohort_strategy = 'global_only')::DOUBLE AS global_only_estimated_usd
FROM day_predictions
GROUP BY ALL
