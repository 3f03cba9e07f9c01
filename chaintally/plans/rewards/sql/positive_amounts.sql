SELECT wallet, txid, net FROM saved_program_txs WHERE program = 'coin_airdrop' AND net > 0
