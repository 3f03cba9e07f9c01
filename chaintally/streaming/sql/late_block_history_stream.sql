SELECT o.id AS output_id, wallet, lower(hex(hash)) AS tx_hash, block_id, time AS timestamp,
       CASE WHEN b.id IS NOT NULL THEN 'complete' WHEN tx.id IS NOT NULL THEN 'waiting_block'
            ELSE 'waiting_tx' END AS status
FROM tx_out o JOIN wallets ON wallet = address
LEFT JOIN tx ON tx.id = o.tx_id LEFT JOIN chain_block b ON b.id = block_id
