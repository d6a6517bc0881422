-- uses: weekly_runs as runs, mart
SELECT payment_id, row_number() OVER by_run::INT AS version_no, type, cents AS revenue,
    as_of_date AS valid_from, lead(as_of_date) OVER by_run AS valid_to,
    valid_to IS NULL AS is_current
FROM (
    SELECT payment_id, as_of_date, type, round(revenue, 2)::DECIMAL(28, 2) AS cents
    FROM mart
    WHERE payment_date <= as_of_date
    WINDOW runs_of_payment AS (PARTITION BY payment_id ORDER BY as_of_date)
    QUALIFY type IS DISTINCT FROM lag(type) OVER runs_of_payment
        OR cents IS DISTINCT FROM lag(cents) OVER runs_of_payment
)
WINDOW by_run AS (PARTITION BY payment_id ORDER BY as_of_date)
