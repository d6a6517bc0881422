-- uses: mart
SELECT payment_id, payment_date, as_of_date,
    date_trunc('year', payment_date)::DATE AS payment_year,
    date_trunc('quarter', payment_date)::DATE AS payment_quarter,
    payment_month, type, revenue::DOUBLE AS revenue,
    country_code, acquisition_channel, persona, subject_learned
FROM mart
