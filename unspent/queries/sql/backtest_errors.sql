-- uses: day_predictions
SELECT payment_id, as_of_date AS backtest_as_of_date, breakage_usd AS actual_breakage_usd,
    cohort_strategy, estimated_usd::DECIMAL(28, 9) AS estimated_usd,
    (estimated_usd - breakage_usd)::DECIMAL(28, 9) AS error_usd
FROM day_predictions
