-- uses: source_events
SELECT replace(source_table, 'raw', 'stg') AS model, row_id, event_ts, hours AS hours_affected
FROM source_events
WHERE student_id IS NULL
