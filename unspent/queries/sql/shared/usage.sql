-- Every cycle with its hours, breakage and student. Decimal division is inexact in DuckDB, so
-- shares are rounded half up in integers, as (2a + b) // 2b.
-- uses: cycles, bookings
SELECT *,
    (hours_unbooked * price_per_hour_usd)::DECIMAL(28, 9) AS breakage_usd,
    CASE WHEN hours_purchased > 0 THEN
        (2 * (hours_unbooked * 1000000000)::HUGEINT + hours_purchased) // (2 * hours_purchased)
    END AS share_billionths,
    share_billionths / 1e9 AS pct_unbooked
FROM (
    SELECT c.*, country_code, acquisition_channel, persona, first_subject, lesson_count,
        s.student_id IS NOT NULL AS is_known,
        coalesce(booked, 0)::DECIMAL(28, 9) AS hours_booked_in_cycle,
        coalesce(seen, 0)::DECIMAL(28, 9) AS hours_booked_to_as_of_date,
        (hours_purchased - least(hours_purchased, hours_booked_in_cycle))::DECIMAL(28, 9)
            AS hours_unbooked,
        (hours_purchased - least(hours_purchased, hours_booked_to_as_of_date))::DECIMAL(28, 9)
            AS hours_remaining
    FROM cycles c
    LEFT JOIN raw_students s ON s.student_id = c.student_id
    LEFT JOIN (
        SELECT as_of_date, cycle_days, payment_id, count(*) AS lesson_count,
            sum(hours_booked) AS booked,
            sum(hours_booked) FILTER (booking_ts::DATE <= as_of_date) AS seen
        FROM bookings
        GROUP BY ALL
    ) USING (as_of_date, cycle_days, payment_id)
)
