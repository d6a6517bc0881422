SELECT lesson_id, student_id, booking_ts::DATE AS booking_date, booking_ts,
    hours_booked::DECIMAL(18, 9) AS hours_booked, loaded_ts,
    min(loaded_ts) OVER (PARTITION BY lesson_id) AS first_loaded_ts,
    count(*) OVER (PARTITION BY lesson_id) AS delivery_count
FROM raw_lessons
QUALIFY row_number() OVER (
    PARTITION BY lesson_id
    ORDER BY loaded_ts DESC, booking_ts DESC NULLS LAST, hours_booked DESC NULLS LAST,
        student_id DESC NULLS LAST
) = 1
