SELECT DISTINCT lesson_id, student_id, booking_ts, hours_booked::DECIMAL(18, 9) AS hours_booked,
    booking_ts::DATE AS booking_date
FROM raw_lessons
