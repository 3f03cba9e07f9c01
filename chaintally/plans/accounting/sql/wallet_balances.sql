WITH earlier AS (SELECT * FROM dated WHERE tx_time < TIMESTAMP '2024-01-01'),
held AS (
    SELECT * FROM tx_out JOIN earlier USING (tx_id)
    WHERE id NOT IN (SELECT id FROM spent_outputs JOIN earlier USING (tx_id))
)
SELECT wallet, count(id) AS held_outputs, coalesce(sum(value), 0) AS balance, min(tx_time) AS oldest_time
FROM wallets LEFT JOIN held ON address = wallet GROUP BY wallet
