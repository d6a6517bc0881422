-- uses: seen_cycles, usage
WITH members AS (
    SELECT cutoff_ts, payment_id, trains, share, price, remaining, hours_purchased,
        list_filter([1, 2, 3, 4], lambda i: subset & (1 << (i - 1)) > 0) AS picked,
        list_select([acquisition_channel, country_code, first_subject, persona], picked) AS cohort
    FROM seen_cycles, range(16) AS subsets(subset)
),
rated AS (
    SELECT *,
        count(*) FILTER (trains AND list_count(cohort) = len(cohort)) OVER same AS cohort_cycles,
        avg(share) FILTER (trains) OVER same AS cohort_rate,
        avg(share) FILTER (trains) OVER (PARTITION BY cutoff_ts, picked) AS global_rate
    FROM members
    WINDOW same AS (PARTITION BY cutoff_ts, picked, cohort)
),
scored AS (
    SELECT picked, min_cycles, breakage_usd::DOUBLE AS actual_usd, price * least(
        remaining, rated.hours_purchased * if(cohort_cycles >= min_cycles, cohort_rate, global_rate)
    ) AS estimated_usd
    FROM rated
    JOIN usage USING (payment_id), unnest([1, 30]) AS sizes(min_cycles)
    WHERE NOT trains AND price IS NOT NULL AND global_rate IS NOT NULL
        AND cycle_end_ts <= TIMESTAMP '2026-04-17'
)
SELECT
    if(len(picked) = 0, 'global', array_to_string(
        list_select(['acquisition_channel', 'country_code', 'first_subject', 'persona'], picked),
        '+'
    )) AS cohort_keys,
    min_cycles, count(*) AS payment_count,
    sum(estimated_usd) AS total_estimated_usd, sum(actual_usd) AS total_actual_usd,
    sum(abs(estimated_usd - actual_usd)) / nullif(sum(actual_usd), 0) AS wape
FROM scored
GROUP BY picked, min_cycles
