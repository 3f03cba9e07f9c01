SELECT wallet, txid, role, if(role = 'coin', net, largest_token) AS units
FROM saved_program_txs WHERE program = 'staking'
