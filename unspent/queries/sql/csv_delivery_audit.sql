-- uses: csv_lines, csv_rows
WITH ids AS (
    SELECT feed, own_id, count(*) AS n, count(DISTINCT csv_rows) AS versions
    FROM csv_rows
    WHERE own_id IS NOT NULL
    GROUP BY feed, own_id
)
SELECT name AS feed,
    (SELECT count(DISTINCT file_name) FROM csv_lines WHERE feed = name) AS file_count,
    (SELECT count(*) FROM csv_lines WHERE feed = name AND is_skipped) AS skipped_lines,
    (SELECT count(*) FROM csv_lines WHERE feed = name AND NOT is_skipped)
        - (SELECT count(*) FROM csv_rows WHERE feed = name) AS rejected_lines,
    (SELECT count(*) FROM csv_rows WHERE feed = name) AS accepted_rows,
    (SELECT count(*) FROM csv_rows WHERE feed = name AND own_id IS NULL) AS null_id_rows,
    (SELECT count(*) FROM ids WHERE feed = name AND n > 1) AS repeated_ids,
    (SELECT count(*) FROM ids WHERE feed = name AND versions > 1) AS conflicting_ids
FROM unnest(['students', 'payments', 'lessons']) AS feeds(name)
