-- uses: usage
SELECT DISTINCT country_code, week_start,
    count(*) OVER this_week AS cycle_count,
    avg(share_billionths) OVER this_week / 1e9 AS week_rate,
    avg(share_billionths) OVER (
        PARTITION BY country_code ORDER BY week_start RANGE INTERVAL 21 DAY PRECEDING
    ) / 1e9 AS trailing_rate,
    avg(share_billionths) OVER (PARTITION BY country_code ORDER BY week_start) / 1e9
        AS cumulative_rate,
    avg(share_billionths) OVER (ORDER BY week_start) / 1e9 AS global_cumulative_rate
FROM (SELECT *, date_trunc('week', cycle_end_ts)::DATE AS week_start FROM usage)
WHERE is_closed AND hours_purchased > 0
WINDOW this_week AS (PARTITION BY country_code, week_start)
