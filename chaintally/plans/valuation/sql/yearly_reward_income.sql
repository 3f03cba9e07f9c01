SELECT wallet, year(tx_time)::INT AS year, count(*) AS rewards, sum(amount) * 0.000001 AS ada_amount,
       coalesce(sum(amount::DOUBLE / 1e6 * usd), 0) AS usd_income, count(*) - count(usd) AS unpriced
FROM (SELECT DISTINCT wallet, tx_id, tx_time, amount FROM payouts)
ASOF LEFT JOIN coin_quotes ON quote_time <= tx_time
GROUP BY ALL
