SELECT 'chain_block' AS table_name, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
       NULL::DECIMAL(38, 0) AS amount_total FROM chain_block
UNION ALL SELECT 'tx', count(*), min(id), max(id), sum(fee) FROM tx
UNION ALL SELECT 'tx_out', count(*), min(id), max(id), sum(value) FROM tx_out
UNION ALL SELECT 'tx_in', count(*), min(tx_in_id), max(tx_in_id), NULL FROM tx_in
UNION ALL SELECT 'ma_tx_out', count(*), min(tx_out_id), max(tx_out_id), sum(quantity) FROM ma_tx_out
UNION ALL SELECT 'ma_tx_mint', count(*), min(id), max(id), sum(quantity) FROM ma_tx_mint
UNION ALL SELECT 'multi_asset', count(*), min(id), max(id), NULL FROM multi_asset
