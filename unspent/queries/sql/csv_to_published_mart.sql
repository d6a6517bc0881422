-- uses: csv_students as raw_students, csv_trusted_payments as raw_payments
-- uses: csv_lessons as raw_lessons, published_mart
SELECT * FROM published_mart
