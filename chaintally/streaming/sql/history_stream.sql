SELECT wallet, tx_hash, out_index, block_id, timestamp FROM wallet_history
