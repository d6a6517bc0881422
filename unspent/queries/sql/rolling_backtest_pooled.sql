-- uses: scorecards
SELECT * EXCLUDE (as_of_date) FROM scorecards WHERE as_of_date IS NULL
