-- uses: source_events
SELECT source_table, date_trunc('month', event_ts)::DATE AS event_month, count(*) AS row_count,
    count(*) FILTER (delay > 24) AS over_1_day,
    count(*) FILTER (delay > 168) AS over_7_days,
    count(*) FILTER (delay > 672) AS over_28_days,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_hours,
    max(delay) AS max_delay_hours
FROM (
    SELECT *, (epoch_us(loaded_ts) - epoch_us(event_ts)) / 3600000000 AS delay
    FROM (
        SELECT source_table, event_ts, loaded_ts FROM source_events
        UNION ALL
        SELECT 'raw_students', join_ts, loaded_ts FROM raw_students
    )
)
WHERE event_ts IS NOT NULL
GROUP BY ALL
