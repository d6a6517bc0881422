-- uses: mart
SELECT payment_id, student_id, payment_ts::DATE AS payment_date,
    if(payment_ts IS NULL, 'no_time', 'unknown_student') AS reason
FROM raw_payments
WHERE payment_id NOT IN (SELECT payment_id FROM mart)
