SELECT booking_ts::DATE AS booking_date, country_code, count(*) AS lesson_count,
    coalesce(sum(hours_booked), 0)::DECIMAL(28, 9) AS hours_booked
FROM raw_lessons l
LEFT JOIN raw_students USING (student_id)
WHERE l.loaded_ts <= booking_ts + INTERVAL 168 HOUR
GROUP BY ALL
