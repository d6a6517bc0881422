-- Every lesson row that lies in a cycle.
-- uses: cycles
SELECT c.*, l.lesson_id, l.booking_ts, l.hours_booked, l.loaded_ts
FROM cycles c
JOIN raw_lessons l
    ON l.student_id = c.student_id AND l.booking_ts >= cycle_start_ts
    AND l.booking_ts < cycle_end_ts
