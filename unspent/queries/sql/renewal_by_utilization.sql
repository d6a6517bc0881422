-- uses: banded
SELECT date_trunc('month', payment_date)::DATE AS payment_month, usage_band,
    count(*) AS cycle_count,
    count(*) FILTER (is_renewed) AS renewed_count, avg(is_renewed::INT) AS renewal_rate,
    coalesce(sum(breakage_usd), 0)::DECIMAL(28, 9) AS breakage_usd
FROM banded
WHERE hours_purchased > 0 AND student_id IS NOT NULL AND payment_date <= DATE '2026-03-13'
GROUP BY ALL
