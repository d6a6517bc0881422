-- uses: csv_unique_rows
SELECT student_id, country_code, acquisition_channel, persona, first_subject
FROM csv_unique_rows
WHERE feed = 'students'
