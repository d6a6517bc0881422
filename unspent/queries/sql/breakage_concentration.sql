-- uses: usage
SELECT band, count(*) AS student_count, sum(total)::DECIMAL(28, 9) AS breakage_usd,
    min(total)::DECIMAL(28, 9) AS smallest_total_usd,
    sum(sum(total)) OVER (ORDER BY band) / nullif(sum(sum(total)) OVER (), 0) AS cumulative_share
FROM (
    SELECT sum(breakage_usd) AS total,
        (1 + 100 * (row_number() OVER (ORDER BY sum(breakage_usd) DESC, student_id) - 1)
            // count(*) OVER ())::INT AS band
    FROM usage
    WHERE is_closed AND student_id IS NOT NULL AND breakage_usd IS NOT NULL
    GROUP BY student_id
)
GROUP BY band
