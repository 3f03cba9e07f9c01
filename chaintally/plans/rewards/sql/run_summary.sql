SELECT program, count(*) FILTER (matched_txs > 0) AS matched_wallets,
       sum(lines_read)::BIGINT AS lines_read, sum(hashes_read)::BIGINT AS hashes_read,
       sum(matched_txs)::BIGINT AS matched_txs, sum(token_rows)::BIGINT AS token_rows,
       sum(coin_rows)::BIGINT AS coin_rows
FROM run_counts GROUP BY program
