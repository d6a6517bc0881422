-- uses: estimates
SELECT payment_id, student_id, hours_booked_to_as_of_date, hours_remaining, estimation_method,
    estimated_usd::DOUBLE AS estimated_breakage_usd
FROM estimates
WHERE is_known AND NOT is_closed
