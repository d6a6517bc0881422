-- uses: day_scorecard
SELECT * FROM day_scorecard
