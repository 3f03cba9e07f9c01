SELECT wallet, program, role, txid, tx_time, net * unit AS token_amount, usd AS token_usd,
       (epoch_us(tx_time) - epoch_us(quote_time)) // 1000000 AS quote_age_seconds,
       token_amount::DOUBLE * usd AS usd_value
FROM role_txs JOIN rules USING (program, role) JOIN dated USING (tx_id) JOIN token_flows USING (tx_id)
ASOF LEFT JOIN quotes ON symbol = price_symbol AND quote_time <= tx_time
WHERE ident = asset_ident AND net > 0
