-- uses: scorecards
SELECT * EXCLUDE (mean_error_usd), mean_error_usd FROM scorecards WHERE as_of_date IS NOT NULL
