WITH own_quotes AS (
    SELECT quote_time, usd FROM quotes JOIN rules ON price_symbol = symbol
    WHERE program = 'coin_airdrop' AND role = 'coin'
)
SELECT wallet, txid, tx_time, amount * 0.000001 AS ada_amount, coin.usd AS coin_usd,
       ada_amount::DOUBLE * coin.usd AS usd_value, usd_value / own.usd AS token_value
FROM payouts
ASOF LEFT JOIN coin_quotes coin ON coin.quote_time <= tx_time
ASOF LEFT JOIN own_quotes own ON own.quote_time <= tx_time
WHERE program = 'coin_airdrop'
