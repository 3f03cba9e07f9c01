SELECT id AS output_id, address, value, txid, block_id, tx_time FROM tx_out JOIN dated USING (tx_id)
