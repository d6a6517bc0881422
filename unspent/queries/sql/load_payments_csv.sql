-- uses: csv_rows
SELECT payment_id, student_id, payment_ts, hours, price_per_hour_usd
FROM csv_rows
WHERE feed = 'payments'
