SELECT wallet, program, txid, tx_date, tx_minute AS tx_time, net * 0.000001 AS ada_amount
FROM saved_program_txs
