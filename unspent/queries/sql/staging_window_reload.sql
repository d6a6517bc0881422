SELECT booking_ts::DATE AS booking_date, count(*) AS row_count,
    coalesce(sum(hours_booked), 0)::DECIMAL(28, 9) AS hours_booked,
    count(*) FILTER (loaded_ts >= TIMESTAMP '2026-02-01') AS rows_added
FROM raw_lessons
WHERE loaded_ts < TIMESTAMP '2026-02-01'
    OR booking_ts::DATE BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
GROUP BY ALL
