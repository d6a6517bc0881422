-- uses: source_events
SELECT source_table, row_id, rule_name, count(*) AS row_count
FROM source_events e
LEFT JOIN raw_students s ON s.student_id = e.student_id,
    unnest(['unknown_student', 'missing_time', 'before_join', 'bad_hours', 'bad_price'])
        AS rules(rule_name)
WHERE CASE rule_name
    WHEN 'unknown_student' THEN e.student_id IS NOT NULL AND s.student_id IS NULL
    WHEN 'missing_time' THEN event_ts IS NULL
    WHEN 'before_join' THEN event_ts < join_ts
    WHEN 'bad_hours' THEN coalesce(hours, 0) <= 0
    WHEN 'bad_price' THEN source_table = 'raw_payments' AND coalesce(price_per_hour_usd, 0) <= 0
END
GROUP BY ALL
