-- uses: mart
SELECT grain, date_trunc(grain, payment_date)::DATE AS period_start, type,
    count(*) AS payment_count, sum(revenue)::DOUBLE AS revenue
FROM mart, unnest(['day', 'month', 'quarter', 'year']) AS grains(grain)
GROUP BY ALL
