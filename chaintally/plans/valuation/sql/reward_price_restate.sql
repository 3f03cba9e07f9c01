WITH rewards AS (SELECT DISTINCT wallet, txid, tx_time, amount * 0.000001 AS ada_amount FROM payouts),
prices AS (
    SELECT tx_time,
           arg_max(usd, (quote_time, received_at, usd)) FILTER (received_at <= tx_time) AS booked_price,
           arg_max(usd, (quote_time, received_at, usd)) AS final_price
    FROM (SELECT DISTINCT tx_time FROM rewards) JOIN price_ticks ON quote_time <= tx_time
    WHERE symbol = 'COIN' AND usd > 0
    GROUP BY tx_time
)
SELECT wallet, txid, tx_time, ada_amount, booked_price, final_price,
       ada_amount::DOUBLE * final_price AS usd_value,
       ada_amount::DOUBLE * (coalesce(final_price, 0) - coalesce(booked_price, 0)) AS adjustment_usd,
       CASE WHEN final_price IS NULL THEN 'unpriced'
            WHEN booked_price IS NULL THEN 'priced_late'
            WHEN final_price = booked_price THEN 'unchanged'
            ELSE 'repriced' END AS status
FROM rewards LEFT JOIN prices USING (tx_time)
