WITH requests AS (SELECT wallet FROM stripped_files WHERE wallet IS NOT NULL ORDER BY file_id LIMIT 10)
SELECT wallet, txid AS tx_hash, block_id, tx_time AS timestamp,
       (SELECT count(*) FROM tx_out o WHERE o.tx_id = w.tx_id AND address = wallet) AS outputs,
       net * 0.000001 AS ada_amount,
       (SELECT string_agg(program, ',' ORDER BY program) FROM program_tx_ids p
        WHERE p.tx_id = w.tx_id) AS programs
FROM wallet_txs w
WHERE receives AND wallet IN (FROM requests)
