-- uses: csv_students as raw_students, csv_payments as raw_payments, csv_lessons as raw_lessons
-- uses: scorecards
SELECT if(as_of_date IS NULL, 'pooled', 'snapshot') AS scope, * FROM scorecards
