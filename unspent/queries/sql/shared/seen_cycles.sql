-- The cycles as each snapshot of the rolling backtest sees them.
-- uses: usage, snapshots
SELECT cutoff_ts, u.payment_id, student_id, cycle_start_ts, hours_purchased,
    country_code, acquisition_channel, persona, first_subject,
    price_per_hour_usd::DOUBLE AS price,
    cycle_end_ts <= cutoff_ts AS trains,
    hours_unbooked / hours_purchased AS share,
    greatest(0, hours_purchased - (
        SELECT coalesce(sum(hours_booked), 0)
        FROM bookings b
        WHERE b.payment_id = u.payment_id AND booking_ts <= cutoff_ts
    ))::DOUBLE AS remaining
FROM usage u, snapshots
WHERE is_known AND hours_purchased > 0
