WITH sums AS (
    SELECT lower(hex(hash)) AS txid, fee,
           (SELECT coalesce(sum(value), 0) FROM spent_outputs WHERE tx_id = tx.id) AS input_value,
           (SELECT coalesce(sum(value), 0) FROM tx_out WHERE tx_id = tx.id) AS output_value,
           (SELECT count(*) FROM tx_in WHERE tx_in_id = tx.id) AS inputs,
           (SELECT count(*) FROM spent_outputs WHERE tx_id = tx.id) AS resolved
    FROM tx
)
SELECT txid, input_value, output_value, inputs - resolved AS missing_inputs,
       input_value - output_value - fee AS difference,
       CASE WHEN inputs = 0 THEN 'no_inputs' WHEN inputs > resolved THEN 'missing_input'
            WHEN difference > 0 THEN 'surplus' ELSE 'shortfall' END AS reason
FROM sums WHERE difference <> 0 OR inputs > resolved
