SELECT w.wallet, txid, tx_date, w.net * 0.000001 AS ada_amount, coalesce(t.net * unit, 0) AS na_amount,
       if(w.net < 0, 'Governance vote', 'Bible NFT holder airdrop') AS tx_type,
       weighted_net * 0.000001 AS old_ada_amount, (w.net < 0) <> (weighted_net < 0) AS label_changed
FROM wallet_txs w JOIN classic_measures USING (wallet, tx_id) JOIN classic_txs USING (tx_id)
LEFT JOIN rules USING (program, role)
LEFT JOIN token_flows t ON t.wallet = w.wallet AND t.tx_id = w.tx_id AND ident = asset_ident
WHERE program = 'token_airdrop'
