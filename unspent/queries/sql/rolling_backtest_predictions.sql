-- uses: predictions
SELECT as_of_date, payment_id, cohort_strategy, estimated_usd, actual_usd, err, abs_err
FROM predictions
