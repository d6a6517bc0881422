-- Every lesson row of a cycle with the cycle's hours up to and including its time.
-- uses: bookings
SELECT *, sum(coalesce(hours_booked, 0)) OVER (PARTITION BY payment_id ORDER BY booking_ts)
    AS running
FROM bookings
