SELECT address, id AS output_id, tx_id, index AS out_index, value, program, role
FROM tx_out JOIN watchlist USING (address)
