-- uses: usage
SELECT payment_id, student_id, cycle_start_ts, cycle_end_ts, is_closed, hours_purchased,
    hours_booked_in_cycle, hours_booked_to_as_of_date, hours_unbooked, pct_unbooked,
    price_per_hour_usd, breakage_usd
FROM usage
