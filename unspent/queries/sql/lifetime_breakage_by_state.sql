-- uses: banded
WITH RECURSIVE observed AS (
    SELECT persona, usage_band, breakage_usd,
        if(is_renewed, lead(usage_band) OVER (PARTITION BY student_id ORDER BY cycle_number), NULL)
            AS next_band
    FROM banded
    QUALIFY usage_band IS NOT NULL AND price_per_hour_usd IS NOT NULL AND is_known
        AND payment_date <= DATE '2026-02-13'
),
horizons(cycles_ahead, persona, usage_band, expected) AS (
    SELECT DISTINCT 0, persona, usage_band, 0::DOUBLE FROM observed
    UNION ALL
    SELECT cycles_ahead + 1, o.persona, o.usage_band,
        avg(breakage_usd::DOUBLE)
            + sum(if(h.usage_band = next_band, expected, 0))
            / count(*) FILTER (h.usage_band = o.usage_band)
    FROM observed o
    JOIN horizons h ON h.persona IS NOT DISTINCT FROM o.persona
    WHERE cycles_ahead < 13
    GROUP BY cycles_ahead, o.persona, o.usage_band
)
SELECT o.persona, o.usage_band, count(*) AS cycle_count, avg(breakage_usd) AS mean_breakage_usd,
    count(next_band) / count(*) AS continue_rate, max(expected) AS expected_breakage_usd
FROM observed o
JOIN horizons h
    ON h.persona IS NOT DISTINCT FROM o.persona AND h.usage_band = o.usage_band
    AND cycles_ahead = 13
GROUP BY ALL
