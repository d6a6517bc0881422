-- Quotients are rounded half away from zero in integers, as (2a + b) // 2b.
-- uses: day_predictions as scored
SELECT *, rank() OVER (ORDER BY wape NULLS LAST)::INT AS strategy_rank
FROM (
    SELECT as_of_date AS backtest_as_of_date, cohort_strategy, count(*) AS payment_count,
        round(sum(estimated_usd), 2)::DECIMAL(28, 2) AS total_estimated_usd,
        round(sum(breakage_usd), 2)::DECIMAL(28, 2) AS total_actual_usd,
        round(sum(estimated_usd - breakage_usd), 2)::DECIMAL(28, 2) AS total_error_usd,
        (sign(sum(miss)) * ((2 * abs(sum(miss)) + count(miss) * 10000000)
            // (count(miss) * 20000000)) * 0.01)::DECIMAL(28, 2) AS mean_error_usd,
        (((2 * sum(abs(miss)) + count(miss) * 10000000)
            // (count(miss) * 20000000)) * 0.01)::DECIMAL(28, 2) AS mae_usd,
        (sign(sum(actual)) * ((20000 * sum(abs(miss)) + abs(sum(actual)))
            // nullif(2 * abs(sum(actual)), 0)) * 0.0001)::DECIMAL(28, 4) AS wape,
        count(*) FILTER (miss > 0) AS overestimate_count,
        count(*) FILTER (miss < 0) AS underestimate_count
    FROM (
        SELECT *, ((estimated_usd - breakage_usd) * 1000000000)::HUGEINT AS miss,
            (breakage_usd * 1000000000)::HUGEINT AS actual
        FROM scored
    )
    GROUP BY as_of_date, cohort_strategy
)
