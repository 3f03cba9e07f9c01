SELECT tx_id, program, role FROM ruled_txs
