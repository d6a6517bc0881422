-- uses: usage
SELECT payment_id, student_id, cycle_start_ts, cycle_end_ts, hours_purchased, hours_booked_in_cycle,
    hours_unbooked, breakage_usd
FROM usage
WHERE is_closed
