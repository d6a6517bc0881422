-- uses: mart
WITH checked AS (
    SELECT 'stg_students' AS model, 'student_id' AS column_name, student_id::VARCHAR AS found
    FROM raw_students
    UNION ALL SELECT 'stg_payments', 'payment_id', payment_id FROM raw_payments
    UNION ALL SELECT 'stg_payments', 'student_id', student_id FROM raw_payments
    UNION ALL SELECT 'stg_lessons', 'lesson_id', lesson_id FROM raw_lessons
    UNION ALL SELECT 'stg_lessons', 'student_id', student_id FROM raw_lessons
    UNION ALL SELECT 'mart_breakage_revenue', 'payment_id', payment_id FROM mart
    UNION ALL SELECT 'mart_breakage_revenue', 'type', type FROM mart
),
counted AS (
    SELECT *, found IN (SELECT payment_id::VARCHAR FROM mart) AS in_mart
    FROM (SELECT *, count(*) AS n FROM checked GROUP BY ALL)
)
SELECT model, column_name, check_name,
    CASE check_name
        WHEN 'unique' THEN count(found) FILTER (n > 1)
        WHEN 'not_null' THEN coalesce(sum(n) FILTER (found IS NULL), 0)
        WHEN 'accepted_values' THEN count(found) FILTER (found NOT IN ('actual', 'predicted'))
        WHEN 'covered_by_mart' THEN coalesce(sum(n) FILTER (NOT in_mart), 0)
    END::BIGINT AS failures,
    failures = 0 AS passed
FROM (VALUES
    ('stg_students', 'student_id', 'unique'),
    ('stg_students', 'student_id', 'not_null'),
    ('stg_payments', 'payment_id', 'unique'),
    ('stg_payments', 'payment_id', 'not_null'),
    ('stg_payments', 'payment_id', 'covered_by_mart'),
    ('stg_payments', 'student_id', 'not_null'),
    ('stg_lessons', 'lesson_id', 'unique'),
    ('stg_lessons', 'lesson_id', 'not_null'),
    ('stg_lessons', 'student_id', 'not_null'),
    ('mart_breakage_revenue', 'payment_id', 'unique'),
    ('mart_breakage_revenue', 'payment_id', 'not_null'),
    ('mart_breakage_revenue', 'type', 'not_null'),
    ('mart_breakage_revenue', 'type', 'accepted_values')
) AS checks(model, column_name, check_name)
LEFT JOIN counted USING (model, column_name)
GROUP BY model, column_name, check_name
