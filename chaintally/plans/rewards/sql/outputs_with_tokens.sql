SELECT id AS output_id, wallet, tx_id, index AS out_index, value, ident, quantity
FROM wallets JOIN tx_out ON address = wallet LEFT JOIN ma_tx_out ON tx_out_id = id
