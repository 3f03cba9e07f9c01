SELECT tx_id, index AS out_index, wallet, value,
       CASE WHEN tx_time IS NULL THEN 3 WHEN tx_time < TIMESTAMP '2024-01-01' THEN 1 ELSE 2 END AS load_no
FROM unspent_outputs JOIN wallets ON wallet = address LEFT JOIN dated USING (tx_id)
