-- uses: csv_students, csv_payments
SELECT * FROM csv_payments WHERE student_id IN (SELECT student_id FROM csv_students)
