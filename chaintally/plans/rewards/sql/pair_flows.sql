SELECT wallet, program, txid, received, spent FROM saved_program_txs
