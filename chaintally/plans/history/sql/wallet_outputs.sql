SELECT wallet, id AS output_id, tx_id, index AS out_index, value
FROM wallets JOIN tx_out ON address = wallet
