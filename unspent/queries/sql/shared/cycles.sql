-- Every timed payment's cycle, once per run.
-- uses: runs, timed_payments
SELECT *, cycle_end_ts::DATE <= as_of_date AS is_closed
FROM (
    SELECT as_of_date, cycle_days, payment_id, student_id,
        payment_ts::DATE AS payment_date,
        hours::BIGINT AS hours_purchased,
        price_per_hour_usd::DECIMAL(18, 9) AS price_per_hour_usd,
        payment_ts AS cycle_start_ts,
        lead(payment_ts) OVER in_order AS next_payment_ts,
        coalesce(lead(payment_ts) OVER in_order, payment_ts + to_days(cycle_days)) AS cycle_end_ts,
        row_number() OVER in_order AS cycle_number
    FROM timed_payments, runs
    WINDOW in_order AS (
        PARTITION BY as_of_date, cycle_days, student_id ORDER BY payment_ts, payment_id
    )
)
