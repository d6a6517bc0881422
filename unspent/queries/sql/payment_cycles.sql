-- uses: cycles
SELECT payment_id, student_id, payment_date, cycle_start_ts AS payment_ts, hours_purchased,
    price_per_hour_usd, cycle_start_ts, cycle_end_ts
FROM cycles
