-- uses: month_ends as runs, mart
WITH books AS (
    SELECT as_of_date, type, coalesce(revenue, 0) AS amount,
        lag(type) OVER by_close AS previous_type,
        amount - lag(coalesce(revenue, 0)) OVER by_close AS change
    FROM mart
    WHERE payment_date <= as_of_date
    WINDOW by_close AS (PARTITION BY payment_id ORDER BY as_of_date)
)
SELECT as_of_date,
    coalesce(lag(sum(amount)) OVER (ORDER BY as_of_date), 0)::DOUBLE AS opening_usd,
    coalesce(sum(amount) FILTER (previous_type IS NULL), 0)::DOUBLE AS new_usd,
    count(*) FILTER (previous_type = 'predicted' AND type = 'actual') AS settled_count,
    coalesce(sum(change) FILTER (previous_type = 'predicted' AND type = 'actual'), 0)::DOUBLE
        AS true_up_usd,
    coalesce(sum(change) FILTER (previous_type = 'predicted' AND type = 'predicted'), 0)::DOUBLE
        AS reestimate_usd,
    coalesce(sum(amount), 0)::DOUBLE AS closing_usd
FROM runs
LEFT JOIN books USING (as_of_date)
GROUP BY as_of_date
