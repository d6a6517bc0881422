-- uses: pace_estimates
SELECT * FROM pace_estimates
