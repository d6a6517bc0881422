-- uses: source_events
WITH daily AS (
    SELECT c.source_table, event_date, count(event_ts) AS row_count
    FROM (
        SELECT source_table,
            unnest(generate_series(min(event_ts::DATE), max(event_ts::DATE), INTERVAL 1 DAY))::DATE
                AS event_date
        FROM source_events
        GROUP BY source_table
    ) c
    LEFT JOIN source_events e ON e.source_table = c.source_table AND event_ts::DATE = event_date
    GROUP BY ALL
)
SELECT d.source_table, d.event_date, d.row_count,
    if(count(earlier.row_count) = 4, median(earlier.row_count), NULL) AS baseline,
    CASE WHEN baseline IS NULL THEN 'no_baseline' WHEN d.row_count < baseline / 2 THEN 'drop'
        WHEN d.row_count > baseline * 2 THEN 'spike' ELSE 'normal'
    END AS status
FROM daily d
LEFT JOIN daily earlier
    ON earlier.source_table = d.source_table
    AND d.event_date - earlier.event_date IN (7, 14, 21, 28)
GROUP BY d.source_table, d.event_date, d.row_count
