-- uses: usage
SELECT payment_id, student_id, payment_date, cycle_start_ts::DATE AS cycle_start_date,
    cycle_end_ts::DATE AS cycle_end_date, as_of_date, hours_purchased, hours_booked_in_cycle,
    hours_unbooked, price_per_hour_usd, breakage_usd,
    country_code, acquisition_channel, persona, first_subject
FROM usage
WHERE is_closed
