-- uses: csv_unique_rows
SELECT lesson_id, student_id, booking_ts, hours_booked, loaded_ts
FROM csv_unique_rows
WHERE feed = 'lessons'
