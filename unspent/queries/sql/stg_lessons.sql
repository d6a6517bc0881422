SELECT booking_ts::DATE AS booking_date, lesson_id, student_id, booking_ts,
    hours_booked::DECIMAL(18, 9) AS hours_booked
FROM raw_lessons
