SELECT wallet, program, txid, tx_time, amount,
       if(tx_time < TIMESTAMP '2024-01-01', 1, 2) AS first_load,
       if(tx_time < TIMESTAMP '2023-12-01', 1, 2) AS last_load
FROM payouts
