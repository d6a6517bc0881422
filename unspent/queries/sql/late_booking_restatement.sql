-- uses: usage, bookings
SELECT payment_id, student_id, cycle_end_ts::DATE AS cycle_end_date, late_rows, late_hours,
    last_loaded_ts,
    (greatest(0, hours_purchased - hours_booked_in_cycle + late_hours)
        * price_per_hour_usd)::DECIMAL(28, 9) AS reported_breakage_usd,
    breakage_usd AS final_breakage_usd,
    (breakage_usd - reported_breakage_usd)::DECIMAL(28, 9) AS delta_usd
FROM usage
JOIN (
    SELECT payment_id, count(*) AS late_rows,
        coalesce(sum(hours_booked), 0)::DECIMAL(28, 9) AS late_hours,
        max(loaded_ts) AS last_loaded_ts
    FROM bookings
    WHERE loaded_ts::DATE > cycle_end_ts::DATE
    GROUP BY payment_id
) USING (payment_id)
WHERE is_closed AND delta_usd != 0
