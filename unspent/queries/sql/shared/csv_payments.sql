-- uses: csv_unique_rows
SELECT payment_id, student_id, payment_ts, hours, price_per_hour_usd
FROM csv_unique_rows
WHERE feed = 'payments'
