-- uses: merged_payments
SELECT * FROM merged_payments
