-- The reported cycles of each run, with their exact revenue.
-- uses: estimates
SELECT *,
    first_subject AS subject_learned,
    date_trunc('month', payment_date)::DATE AS payment_month,
    CASE WHEN is_closed THEN 'actual' ELSE 'predicted' END AS type,
    CASE WHEN is_closed THEN breakage_usd ELSE estimated_usd END AS revenue
FROM estimates
WHERE is_closed OR is_known
