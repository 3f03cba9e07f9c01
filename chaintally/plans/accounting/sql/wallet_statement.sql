SELECT wallet, row_number() OVER so_far AS position, txid, tx_time, net, sum(net) OVER so_far AS balance,
       (SELECT string_agg(program, ',' ORDER BY program) FROM program_tx_ids p
        WHERE p.tx_id = w.tx_id) AS programs
FROM wallet_txs w WINDOW so_far AS (PARTITION BY wallet ORDER BY tx_time, tx_id)
