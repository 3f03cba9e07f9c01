SELECT 'tx_block' AS check_name, count(*) AS rows_checked,
       count(*) FILTER (block_id NOT IN (SELECT id FROM chain_block)) AS violations FROM tx
UNION ALL
SELECT 'output_tx', count(*), count(*) FILTER (tx_id NOT IN (SELECT id FROM tx)) FROM tx_out
UNION ALL
SELECT 'input_tx', count(*), count(*) FILTER (tx_in_id NOT IN (SELECT id FROM tx)) FROM tx_in
UNION ALL
SELECT 'input_output', count(*), count(*) - (SELECT count(*) FROM spent_outputs) FROM tx_in
UNION ALL
SELECT 'token_output', count(*), count(*) FILTER (tx_out_id NOT IN (SELECT id FROM tx_out)) FROM ma_tx_out
UNION ALL
SELECT 'token_asset', count(*), count(*) FILTER (ident NOT IN (SELECT id FROM multi_asset)) FROM ma_tx_out
UNION ALL
SELECT 'mint_asset', count(*), count(*) FILTER (ident NOT IN (SELECT id FROM multi_asset)) FROM ma_tx_mint
UNION ALL
SELECT 'block_order', count(*), count(*) FILTER (time < previous)
FROM (SELECT time, lag(time) OVER (ORDER BY id) AS previous FROM chain_block)
UNION ALL
SELECT 'spend_order', count(*), count(*) FILTER (spender.block_id < maker.block_id)
FROM tx_in LEFT JOIN tx spender ON spender.id = tx_in_id LEFT JOIN tx maker ON maker.id = tx_out_id
