-- uses: usage
SELECT *,
    CASE WHEN hours_purchased <= 0 OR hours_purchased IS NULL THEN NULL
        WHEN hours_booked_in_cycle <= 0 THEN 'none'
        WHEN hours_booked_in_cycle < hours_purchased / 2 THEN 'low'
        WHEN hours_booked_in_cycle < hours_purchased THEN 'high'
        ELSE 'full'
    END AS usage_band,
    coalesce(next_payment_ts <= cycle_start_ts + INTERVAL 840 HOUR, false) AS is_renewed
FROM usage
