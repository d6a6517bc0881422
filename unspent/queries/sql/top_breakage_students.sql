-- uses: usage
SELECT country_code,
    row_number() OVER (PARTITION BY country_code ORDER BY sum(breakage_usd) DESC, student_id)::INT
        AS country_rank,
    student_id, count(*) AS closed_cycles,
    sum(hours_unbooked)::DECIMAL(28, 9) AS hours_unbooked,
    sum(breakage_usd)::DECIMAL(28, 9) AS breakage_usd
FROM usage
WHERE is_closed AND is_known AND breakage_usd IS NOT NULL
GROUP BY country_code, student_id
HAVING sum(breakage_usd) > 0
QUALIFY country_rank <= 10
