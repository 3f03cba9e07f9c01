SELECT * FROM staking_rows
