SELECT wallet, tx_hash, block_id, timestamp,
       row_number() OVER (PARTITION BY wallet ORDER BY timestamp DESC, tx_hash) AS position
FROM wallet_history
