SELECT wallet, m.mark AS old_mark, count(tx_hash) AS new_rows, count(DISTINCT tx_hash) AS new_txs,
       coalesce(max(block_id), m.mark) AS new_mark,
       CASE WHEN count(tx_hash) = 0 THEN 'none' WHEN m.mark > 0 THEN 'append' ELSE 'create' END AS action
FROM wallets LEFT JOIN marks m USING (wallet) LEFT JOIN new_history USING (wallet)
GROUP BY wallet, m.mark
