SELECT wallet, count(*) AS lines, count(tx_hash) AS hashes, count(DISTINCT tx_hash) AS distinct_txs, mark
FROM saved_lines JOIN marks USING (wallet) GROUP BY wallet, mark
