-- uses: csv_rows
SELECT student_id, join_ts, country_code, acquisition_channel, persona, first_subject
FROM csv_rows
WHERE feed = 'students'
