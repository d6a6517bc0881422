-- uses: month_ends as runs, mart
SELECT as_of_date, type, count(*) AS payment_count,
    count(*) FILTER (payment_date > as_of_date) AS not_started_count,
    sum(revenue)::DOUBLE AS revenue
FROM mart
GROUP BY ALL
