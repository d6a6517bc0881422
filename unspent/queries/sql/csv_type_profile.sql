-- uses: csv_values
SELECT feed, column_name, count(line_id) AS line_count,
    count(line_id) - count(content) AS null_count,
    count(content) - count(typed) AS invalid_count,
    count(typed) AS valid_count,
    count(DISTINCT typed) AS distinct_values
FROM (
    SELECT 'students' AS feed, unnest([
        'student_id', 'join_ts', 'country_code', 'acquisition_channel', 'persona', 'first_subject'
    ]) AS column_name
    UNION ALL
    SELECT 'payments',
        unnest(['payment_id', 'student_id', 'payment_ts', 'hours', 'price_per_hour_usd'])
    UNION ALL
    SELECT 'lessons', unnest(['lesson_id', 'student_id', 'booking_ts', 'hours_booked'])
)
LEFT JOIN csv_values USING (feed, column_name)
GROUP BY feed, column_name
