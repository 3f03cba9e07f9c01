WITH candidates AS (
    SELECT wallet, txid FROM saved_hashes JOIN marks USING (wallet)
    WHERE mark > 0 OR wallet NOT IN (SELECT wallet FROM new_history)
    UNION
    SELECT wallet, tx_hash FROM new_history
)
SELECT wallet, program, txid, tx_date,
       NOT EXISTS (FROM saved_hashes s WHERE s.wallet = c.wallet AND s.txid = c.txid) AS is_new
FROM candidates c JOIN dated USING (txid) JOIN classic_txs USING (tx_id)
LEFT JOIN wallet_flows USING (wallet, tx_id)
WHERE program <> 'coin_airdrop' OR net > 0
