WITH reaches(table_name, reach) AS (
    SELECT 'chain_block', max(id) FROM chain_block
    UNION ALL SELECT 'tx', max(block_id) FROM tx
    UNION ALL SELECT 'tx_out', max(block_id) FROM tx_out JOIN tx ON tx.id = tx_id
    UNION ALL SELECT 'tx_in', max(block_id) FROM tx_in JOIN tx ON tx.id = tx_in_id
    UNION ALL SELECT 'ma_tx_out', max(block_id)
              FROM ma_tx_out JOIN tx_out o ON o.id = tx_out_id JOIN tx ON tx.id = o.tx_id
),
frontier AS (SELECT min(reach) FROM reaches),
last_tx AS (SELECT max(id) FROM tx WHERE block_id < (FROM frontier)),
last_output AS (SELECT max(id) FROM tx_out WHERE tx_id <= (FROM last_tx)),
tallies(table_name, kept_rows, all_rows) AS (
    SELECT 'chain_block', count(*) FILTER (id < (FROM frontier)), count(*) FROM chain_block
    UNION ALL SELECT 'tx', count(*) FILTER (block_id < (FROM frontier)), count(*) FROM tx
    UNION ALL SELECT 'tx_out', count(*) FILTER (tx_id <= (FROM last_tx)), count(*) FROM tx_out
    UNION ALL SELECT 'tx_in', count(*) FILTER (tx_in_id <= (FROM last_tx)), count(*) FROM tx_in
    UNION ALL SELECT 'ma_tx_out', count(*) FILTER (tx_out_id <= (FROM last_output)), count(*)
              FROM ma_tx_out
    UNION ALL SELECT 'ma_tx_mint', count(*) FILTER (tx_id <= (FROM last_tx)), count(*)
              FROM ma_tx_mint
    UNION ALL SELECT 'multi_asset', count(*), count(*) FROM multi_asset
)
SELECT table_name, reach, kept_rows, all_rows - kept_rows AS held_rows
FROM tallies LEFT JOIN reaches USING (table_name)
