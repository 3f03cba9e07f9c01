SELECT wallet, tx_hash, block_id, timestamp FROM wallet_history
