-- The cohort rates of the single backtest.
-- uses: backtest_day as runs, usage
WITH training AS (SELECT * FROM usage WHERE is_closed AND is_known AND hours_purchased > 0)
SELECT *, (((2 * shares + cycle_count) // nullif(2 * cycle_count, 0)) * 0.000000001)::DECIMAL(18, 9)
    AS rate
FROM (
    SELECT 'specific' AS cohort_level, country_code, persona, acquisition_channel,
        count(*) AS cycle_count, sum(share_billionths) AS shares
    FROM training
    WHERE country_code IS NOT NULL AND persona IS NOT NULL AND acquisition_channel IS NOT NULL
    GROUP BY country_code, persona, acquisition_channel
    UNION ALL
    SELECT 'country', country_code, NULL, NULL, count(*), sum(share_billionths)
    FROM training
    WHERE country_code IS NOT NULL
    GROUP BY country_code
    UNION ALL
    SELECT 'global', NULL, NULL, NULL, count(*), sum(share_billionths)
    FROM training
)
