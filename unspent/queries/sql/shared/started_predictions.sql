-- uses: day_predictions
SELECT * FROM day_predictions WHERE payment_date <= as_of_date
