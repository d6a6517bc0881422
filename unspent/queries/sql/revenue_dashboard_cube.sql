-- uses: mart
SELECT payment_month, type,
    grouping(country_code, acquisition_channel, persona, subject_learned)::INT AS rolled_up,
    country_code, acquisition_channel, persona, subject_learned,
    count(*) AS payment_count, sum(revenue)::DOUBLE AS revenue
FROM mart
GROUP BY payment_month, type, CUBE (country_code, acquisition_channel, persona, subject_learned)
