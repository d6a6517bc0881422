-- uses: student_estimates
SELECT * FROM student_estimates
