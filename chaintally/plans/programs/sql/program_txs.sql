SELECT program, txid, tx_time, role, address, index AS out_index, watched_outputs, watched_value
FROM tx_out JOIN watchlist USING (address) LEFT JOIN rules USING (program, role) JOIN dated USING (tx_id)
JOIN (
    SELECT program, tx_id, count(*) AS watched_outputs, sum(value) AS watched_value
    FROM tx_out JOIN program_addresses USING (address) GROUP BY ALL
) USING (program, tx_id)
QUALIFY row_number() OVER (PARTITION BY program, tx_id ORDER BY priority NULLS LAST, role, index) = 1
