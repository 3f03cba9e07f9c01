SELECT DISTINCT ON (wallet) wallet, tx_hash, block_id, timestamp
FROM wallet_history ORDER BY wallet, block_id DESC, tx_hash
