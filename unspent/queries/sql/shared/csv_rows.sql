-- The accepted lines of all feeds. Columns of other feeds are null.
-- uses: csv_values
SELECT feed,
    max(typed) FILTER (column_name = 'student_id')::BIGINT AS student_id,
    max(typed) FILTER (column_name = 'join_ts')::TIMESTAMP AS join_ts,
    max(typed) FILTER (column_name = 'country_code') AS country_code,
    max(typed) FILTER (column_name = 'acquisition_channel') AS acquisition_channel,
    max(typed) FILTER (column_name = 'persona') AS persona,
    max(typed) FILTER (column_name = 'first_subject') AS first_subject,
    max(typed) FILTER (column_name = 'payment_id')::BIGINT AS payment_id,
    max(typed) FILTER (column_name = 'payment_ts')::TIMESTAMP AS payment_ts,
    max(typed) FILTER (column_name = 'hours')::BIGINT AS hours,
    max(typed) FILTER (column_name = 'price_per_hour_usd')::DECIMAL(18, 9) AS price_per_hour_usd,
    max(typed) FILTER (column_name = 'lesson_id')::BIGINT AS lesson_id,
    max(typed) FILTER (column_name = 'booking_ts')::TIMESTAMP AS booking_ts,
    max(typed) FILTER (column_name = 'hours_booked')::DECIMAL(18, 9) AS hours_booked,
    max(typed) FILTER (column_name = feed[:-2] || '_id')::BIGINT AS own_id
FROM csv_values
GROUP BY feed, line_id
HAVING NOT bool_or(is_invalid)
