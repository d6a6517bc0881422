-- uses: cycles
SELECT row_number() OVER (ORDER BY student_id NULLS LAST, cycle_start_ts, payment_id)::INT
    AS row_no,
    payment_id, student_id, cycle_start_ts, cycle_end_ts, hours_purchased
FROM cycles
QUALIFY row_no <= 5
