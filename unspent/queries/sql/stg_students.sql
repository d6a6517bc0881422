SELECT join_ts::DATE AS join_date, student_id, join_ts,
    country_code, acquisition_channel, persona, first_subject
FROM raw_students
