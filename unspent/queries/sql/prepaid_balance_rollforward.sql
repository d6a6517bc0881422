-- uses: usage
WITH counted AS (
    SELECT hours_purchased * price_per_hour_usd AS worth, breakage_usd,
        date_trunc('month', cycle_start_ts) AS bought_in,
        if(is_closed, date_trunc('month', cycle_end_ts), TIMESTAMP '9999-01-01') AS settled_in
    FROM usage
    WHERE hours_purchased > 0 AND price_per_hour_usd IS NOT NULL AND payment_date <= as_of_date
),
months AS (
    SELECT unnest(generate_series(min(bought_in), DATE '2026-04-01', INTERVAL 1 MONTH)) AS month
    FROM counted
)
SELECT month::DATE AS month_start,
    sum(if(bought_in < month AND settled_in >= month, worth, 0))::DECIMAL(28, 9) AS opening_usd,
    sum(if(bought_in = month, worth, 0))::DECIMAL(28, 9) AS purchased_usd,
    sum(if(settled_in = month, worth - breakage_usd, 0))::DECIMAL(28, 9) AS booked_usd,
    sum(if(settled_in = month, breakage_usd, 0))::DECIMAL(28, 9) AS breakage_usd,
    sum(if(bought_in <= month AND settled_in > month, worth, 0))::DECIMAL(28, 9) AS closing_usd
FROM months
JOIN counted ON bought_in <= month
GROUP BY month
