WITH shares AS (
    SELECT wallet, month, tx_id IN (SELECT tx_id FROM program_tx_ids) AS in_program,
           if(all_spent = 0, 0, fee::DOUBLE * spent / all_spent) AS share
    FROM wallet_txs
    JOIN (SELECT tx_id, sum(value) AS all_spent FROM spent_outputs GROUP BY tx_id) USING (tx_id)
    WHERE spends
)
SELECT wallet, month, count(*) AS txs, sum(share) AS fees, count(*) FILTER (in_program) AS program_txs,
       coalesce(sum(share) FILTER (in_program), 0) AS program_fees
FROM shares GROUP BY wallet, month
