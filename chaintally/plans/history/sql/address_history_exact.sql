SELECT wallet, txid AS tx_hash, block_id, tx_time AS timestamp,
       CASE WHEN receives AND spends THEN 'both' WHEN receives THEN 'in' ELSE 'out' END AS direction
FROM wallet_txs
