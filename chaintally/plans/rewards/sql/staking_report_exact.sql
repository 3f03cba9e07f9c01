SELECT w.wallet, txid, tx_date, if(role = 'token', 0, w.net) * 0.000001 AS ada_amount,
       if(role = 'token', coalesce(t.net * unit, 0), 0) AS indy_amount,
       CASE WHEN role = 'token' THEN 'INDY rewards withdraw'
            WHEN w.net < 0 THEN 'Governance vote'
            ELSE 'ADA Rewards withdraw' END AS tx_type
FROM wallet_txs w JOIN classic_txs USING (tx_id) LEFT JOIN rules USING (program, role)
LEFT JOIN token_flows t ON t.wallet = w.wallet AND t.tx_id = w.tx_id AND ident = asset_ident
WHERE program = 'staking'
