SELECT wallet, concat_ws(',', tx_hash, block_id, strftime(timestamp, '%Y-%m-%d %H:%M:%S')) AS line
FROM wallet_history
