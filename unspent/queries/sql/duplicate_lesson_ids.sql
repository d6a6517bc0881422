SELECT lesson_id, count(*) AS row_count,
    count(DISTINCT (student_id, booking_ts, hours_booked)) AS version_count,
    min(loaded_ts) AS first_loaded_ts, max(loaded_ts) AS last_loaded_ts
FROM raw_lessons
GROUP BY lesson_id
HAVING count(*) > 1
