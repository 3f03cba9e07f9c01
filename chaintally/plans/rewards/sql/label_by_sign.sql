SELECT wallet, 'staking' AS program, txid, tx_type FROM staking_rows
UNION ALL
SELECT wallet, 'token_airdrop', txid, tx_type FROM token_airdrop_rows
