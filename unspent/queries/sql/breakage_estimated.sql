-- uses: estimates
SELECT payment_id, student_id, payment_date, cycle_start_ts::DATE AS cycle_start_date,
    cycle_end_ts::DATE AS cycle_end_date, as_of_date,
    greatest(0, as_of_date - cycle_start_date) AS days_into_cycle,
    cycle_end_date - as_of_date AS days_remaining,
    hours_purchased, hours_booked_to_as_of_date, hours_remaining, price_per_hour_usd,
    utilization::DOUBLE AS utilization_pct,
    (1 - rate)::DOUBLE AS expected_booking_pct,
    is_above_booking_pace, estimation_method,
    estimated_usd::DOUBLE AS estimated_breakage_usd,
    estimated_hours::DOUBLE AS estimated_unbooked_hours,
    country_code, acquisition_channel, persona, first_subject
FROM estimates
WHERE is_known AND NOT is_closed
