-- Every delivered line, with its fields if its quotes and their number are right.
SELECT feed, line_id, file_name, names, kinds, line_no = 1 OR line_text = '' AS is_skipped,
    CASE WHEN NOT is_skipped
        AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
        AND len(found) = len(names)
    THEN found END AS fields
FROM (
    SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS found
    FROM (
        SELECT 'students' AS feed, *,
            ['student_id', 'join_ts', 'country_code', 'acquisition_channel', 'persona',
                'first_subject'] AS names,
            ['integer', 'time', 'text', 'text', 'text', 'text'] AS kinds
        FROM students_csv
        UNION ALL
        SELECT 'payments', *,
            ['payment_id', 'student_id', 'payment_ts', 'hours', 'price_per_hour_usd'],
            ['integer', 'integer', 'time', 'integer', 'decimal']
        FROM payments_csv
        UNION ALL
        SELECT 'lessons', *,
            ['lesson_id', 'student_id', 'booking_ts', 'hours_booked'],
            ['integer', 'integer', 'time', 'decimal']
        FROM lessons_csv
    )
)
