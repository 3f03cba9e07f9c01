SELECT * FROM token_airdrop_rows
