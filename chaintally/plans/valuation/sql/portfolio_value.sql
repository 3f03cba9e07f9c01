WITH quoted AS (
    SELECT DISTINCT ON (asset_ident) asset_ident, price_symbol, unit
    FROM rules WHERE price_symbol IS NOT NULL ORDER BY asset_ident, program, role
),
held AS (
    SELECT address, 'COIN' AS symbol, value * 0.000001 AS whole FROM unspent_outputs
    UNION ALL
    SELECT address, price_symbol, quantity * unit
    FROM unspent_outputs JOIN ma_tx_out ON tx_out_id = id JOIN quoted ON asset_ident = ident
),
closing AS (
    SELECT symbol, arg_max(usd, quote_time) AS usd
    FROM quotes WHERE quote_time <= (SELECT max(time) FROM chain_block) GROUP BY symbol
)
SELECT wallet, symbol, sum(whole) AS amount, usd, sum(whole)::DOUBLE * usd AS usd_value
FROM held JOIN wallets ON wallet = address LEFT JOIN closing USING (symbol)
GROUP BY wallet, symbol, usd HAVING sum(whole) > 0
