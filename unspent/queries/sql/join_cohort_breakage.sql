-- uses: usage
SELECT join_month, cycle_number::INT AS cycle_number, cohort_students, count(*) AS paying_students,
    count(*) / cohort_students AS retention,
    count(*) FILTER (is_closed) AS closed_cycles,
    avg(pct_unbooked) FILTER (is_closed) AS avg_pct_unbooked,
    sum(breakage_usd) FILTER (is_closed)::DECIMAL(28, 9) AS breakage_usd
FROM usage
JOIN (
    SELECT student_id, date_trunc('month', join_ts)::DATE AS join_month,
        count(*) OVER (PARTITION BY join_month) AS cohort_students
    FROM raw_students
    WHERE join_ts IS NOT NULL
) USING (student_id)
WHERE payment_date <= as_of_date
GROUP BY join_month, cycle_number, cohort_students
