-- uses: csv_rows
SELECT lesson_id, student_id, booking_ts, hours_booked FROM csv_rows WHERE feed = 'lessons'
