-- uses: mart
SELECT dimension, segment, type, count(*) AS payment_count, sum(revenue)::DOUBLE AS revenue,
    sum(revenue) / nullif(sum(sum(revenue)) OVER (PARTITION BY dimension, type), 0) AS revenue_share
FROM (
    SELECT type, revenue,
        unnest(['country_code', 'acquisition_channel', 'persona', 'subject_learned']) AS dimension,
        unnest([country_code, acquisition_channel, persona, subject_learned]) AS segment
    FROM mart
)
GROUP BY dimension, segment, type
