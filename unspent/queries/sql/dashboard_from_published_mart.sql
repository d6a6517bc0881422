-- uses: published_mart
WITH kept AS (
    SELECT 'all' AS request, * FROM published_mart
    UNION ALL
    SELECT 'quarter', * FROM published_mart WHERE payment_date BETWEEN '2026-01-01' AND '2026-03-31'
    UNION ALL
    SELECT 'markets', * FROM published_mart
    WHERE payment_date >= '2026-03-01' AND country_code IN ('US', 'GB', 'DE')
    UNION ALL
    SELECT 'campaign', * FROM published_mart
    WHERE payment_date BETWEEN '2025-11-28' AND '2025-12-25' AND acquisition_channel = 'Search Ads'
        AND coalesce(persona, 'hobbyist') = 'hobbyist' AND subject_learned = 'english'
)
SELECT request, tile, label, as_of_date, count(*) AS payment_count,
    coalesce(sum(revenue) FILTER (type = 'actual'), 0) AS actual_usd,
    coalesce(sum(revenue) FILTER (type = 'predicted'), 0) AS predicted_usd
FROM (
    SELECT *,
        unnest([
            'total', 'month', 'country_code', 'acquisition_channel', 'persona', 'subject_learned'
        ]) AS tile,
        unnest([
            NULL, strftime(payment_month, '%Y-%m'), country_code, acquisition_channel, persona,
            subject_learned
        ]) AS label
    FROM kept
)
GROUP BY ALL
