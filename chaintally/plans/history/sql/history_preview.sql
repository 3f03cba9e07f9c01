SELECT wallet, row_number() OVER (PARTITION BY wallet ORDER BY timestamp DESC, tx_hash)::INT AS position,
       tx_hash, block_id, timestamp, greatest(count(*) OVER (PARTITION BY wallet) - 5, 0) AS more
FROM new_history QUALIFY position <= 5
