-- uses: usage
SELECT (SELECT count(*) FROM raw_students) AS student_rows,
    (SELECT count(*) FROM raw_payments) AS payment_rows,
    (SELECT count(*) FROM raw_lessons) AS lesson_rows,
    count(lesson_count) AS cycles_with_bookings,
    count(*) FILTER (counts AND has_ended) AS training_cycles,
    avg(hours_unbooked / hours_purchased) FILTER (counts AND has_ended) AS global_rate,
    count(*) FILTER (counts AND NOT has_ended AND cycle_end_ts <= TIMESTAMP '2026-04-17')
        AS scorable_cycles
FROM (
    SELECT * REPLACE (nullif(hours_purchased, 0) AS hours_purchased),
        is_known AND hours_purchased > 0 AS counts,
        cycle_end_ts <= TIMESTAMP '2026-02-28' AS has_ended
    FROM usage
)
