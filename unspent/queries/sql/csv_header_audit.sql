WITH lines AS (
    SELECT *, regexp_replace(line_text, '^\x{FEFF}', '') AS text
    FROM (
        SELECT 'students' AS feed, *, [
            'student_id', 'join_ts', 'country_code', 'acquisition_channel', 'persona',
            'first_subject'
        ] AS expected
        FROM students_csv
        UNION ALL
        SELECT 'payments', *,
            ['payment_id', 'student_id', 'payment_ts', 'hours', 'price_per_hour_usd']
        FROM payments_csv
        UNION ALL
        SELECT 'lessons', *, ['lesson_id', 'student_id', 'booking_ts', 'hours_booked']
        FROM lessons_csv
    )
),
files AS (
    SELECT feed, file_name, expected, arg_min(text, line_id) FILTER (line_no = 1) AS header,
        coalesce(list(text) FILTER (line_no != 1 AND line_text != ''), []) AS data
    FROM lines
    GROUP BY ALL
),
named AS (
    SELECT *, [
        regexp_replace(trim(name, ' '), '(?s)^"(.*)"$', '\1')
        FOR name IN string_split(coalesce(header, ''), ',')
    ] AS names
    FROM files
),
checked AS (
    SELECT *, [name FOR name IN expected IF NOT list_contains(names, name)] AS missing FROM named
)
SELECT feed, file_name,
    CASE WHEN coalesce(header, '') = '' THEN 'no_header'
        WHEN len(missing) > 0 THEN 'missing_columns'
        WHEN len(names) > len(expected) THEN 'extra_columns'
        WHEN names != expected THEN 'reordered'
        ELSE 'ok' END AS status,
    nullif(array_to_string(missing, ','), '') AS missing_columns,
    len(data) AS data_lines,
    len([line FOR line IN data IF line = header]) AS repeated_headers
FROM checked
