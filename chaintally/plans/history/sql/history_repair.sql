WITH true_txs AS (SELECT DISTINCT wallet, tx_hash, block_id, timestamp FROM wallet_history)
SELECT wallet, txid AS tx_hash, 'delete' AS action, NULL::BIGINT AS block_id, NULL::TIMESTAMP AS timestamp
FROM saved_hashes s ANTI JOIN true_txs t ON t.wallet = s.wallet AND t.tx_hash = s.txid
UNION ALL
SELECT DISTINCT wallet, tx_hash, 'update', block_id, timestamp
FROM true_txs JOIN saved_lines USING (wallet, tx_hash) WHERE saved_block IS DISTINCT FROM block_id
UNION ALL
SELECT wallet, tx_hash, 'insert', block_id, timestamp
FROM true_txs t JOIN marks USING (wallet) ANTI JOIN saved_lines USING (wallet, tx_hash)
WHERE block_id <= greatest(mark, (SELECT max(block_id) FROM true_txs s
                                  JOIN saved_lines USING (wallet, tx_hash) WHERE s.wallet = t.wallet))
