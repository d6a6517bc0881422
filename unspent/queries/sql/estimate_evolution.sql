-- uses: usage, bookings
WITH calendar AS (
    SELECT unnest(generate_series(min(payment_date), DATE '2026-04-17', INTERVAL 1 DAY))::DATE
        AS day
    FROM usage
),
settled AS (
    SELECT day, count(payment_id) AS closed_cycles, coalesce(sum(breakage_usd), 0) AS actual_usd,
        (2 * sum(share_billionths) + count(share_billionths))
            // nullif(2 * count(share_billionths), 0) AS rate_billionths
    FROM calendar
    LEFT JOIN usage ON cycle_end_ts::DATE <= day
    GROUP BY day
),
running AS (
    SELECT day, u.payment_id, rate_billionths, u.hours_purchased AS hours, breakage_usd,
        u.price_per_hour_usd::DOUBLE AS price, coalesce(sum(hours_booked), 0) AS booked
    FROM settled
    JOIN usage u ON is_known AND u.payment_date <= day AND u.cycle_end_ts::DATE > day
    LEFT JOIN bookings b ON b.payment_id = u.payment_id AND booking_ts::DATE <= day
    GROUP BY ALL
),
estimated AS (
    SELECT day, payment_id, breakage_usd,
        sign(booked) * sign(hours) * (
            (2 * abs(booked * 1000000000)::HUGEINT + abs(hours)) // nullif(2 * abs(hours), 0)
        ) > 1000000000 - rate_billionths AS is_guarded,
        price * if(
            is_guarded, greatest(0, hours - booked), greatest(0, hours) * rate_billionths / 1e9
        ) AS estimated_usd
    FROM running
)
SELECT day AS as_of_date, rate_billionths / 1e9 AS global_rate, closed_cycles,
    actual_usd::DECIMAL(28, 9) AS actual_usd,
    count(payment_id) AS open_cycles,
    count(*) FILTER (is_guarded) AS guarded_cycles,
    coalesce(sum(estimated_usd), 0) AS predicted_usd,
    coalesce(sum(breakage_usd), 0)::DECIMAL(28, 9) AS open_outcome_usd
FROM settled
LEFT JOIN estimated USING (day)
GROUP BY ALL
