-- uses: plan_lengths as runs, mart
SELECT cycle_days, type, rate::DOUBLE AS global_rate, count(*) AS payment_count,
    sum(revenue)::DOUBLE AS revenue
FROM mart
GROUP BY ALL
