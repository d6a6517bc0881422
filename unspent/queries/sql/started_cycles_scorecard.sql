-- uses: started_predictions as scored, day_scorecard
SELECT * FROM day_scorecard
