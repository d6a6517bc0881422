-- uses: mart
SELECT 'stg' AS layer, 'stg_students' AS model, count(*) AS row_count,
    count(DISTINCT student_id) AS key_count, 7 AS described_columns, NULL::DOUBLE AS total_usd
FROM raw_students
UNION ALL
SELECT 'stg', 'stg_payments', count(*), count(DISTINCT payment_id), 6, NULL FROM raw_payments
UNION ALL
SELECT 'stg', 'stg_lessons', count(*), count(DISTINCT lesson_id), 5, NULL FROM raw_lessons
UNION ALL
SELECT 'intermediate', 'int_breakage_actual', count(*), count(DISTINCT payment_id), 15, sum(revenue)
FROM mart
WHERE is_closed
UNION ALL
SELECT 'intermediate', 'int_breakage_estimated', count(*), count(DISTINCT payment_id), 22,
    sum(revenue)
FROM mart
WHERE NOT is_closed
UNION ALL
SELECT 'mart', 'mart_breakage_revenue', count(*), count(DISTINCT payment_id), 12, sum(revenue)
FROM mart
