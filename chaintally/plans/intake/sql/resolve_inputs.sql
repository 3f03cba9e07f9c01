SELECT i.tx_out_id AS source_tx_id, i.tx_out_index AS source_index, i.tx_in_id AS spending_tx_id,
       o.id AS output_id, o.address, o.value,
       CASE WHEN o.id IS NOT NULL
            THEN (SELECT count(*) FROM ma_tx_out t WHERE t.tx_out_id = o.id) END AS token_rows
FROM tx_in i LEFT JOIN tx_out o ON o.tx_id = i.tx_out_id AND o.index = i.tx_out_index
