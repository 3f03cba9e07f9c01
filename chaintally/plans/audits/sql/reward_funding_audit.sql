SELECT wallet, program, txid, amount, program_spent, program_received,
       CASE WHEN program_spent - program_received >= amount THEN 'funded'
            WHEN (SELECT count(*) FROM tx_in WHERE tx_in_id = p.tx_id)
                 > (SELECT count(*) FROM spent_outputs s WHERE s.tx_id = p.tx_id) THEN 'unknown'
            WHEN program_spent > program_received THEN 'partly_funded'
            ELSE 'third_party' END AS verdict
FROM payouts p JOIN (
    SELECT program, tx_id, sum(spent) AS program_spent, sum(received) AS program_received
    FROM coin_flows JOIN program_addresses USING (address) GROUP BY ALL
) USING (program, tx_id)
