-- uses: csv_lines, csv_values
SELECT file_name, count(accepted.line_id) AS accepted_rows,
    count(*) - accepted_rows AS rejected_lines,
    coalesce(sum(hours), 0)::DECIMAL(28, 9) AS hours_booked,
    min(booking_ts) AS first_booking_ts,
    max(booking_ts) AS last_booking_ts
FROM csv_lines
LEFT JOIN (
    SELECT line_id,
        max(typed) FILTER (column_name = 'hours_booked')::DECIMAL(18, 9) AS hours,
        max(typed) FILTER (column_name = 'booking_ts')::TIMESTAMP AS booking_ts
    FROM csv_values
    WHERE feed = 'lessons'
    GROUP BY line_id
    HAVING NOT bool_or(is_invalid)
) accepted ON accepted.line_id = csv_lines.line_id
WHERE feed = 'lessons' AND NOT is_skipped
GROUP BY file_name
