SELECT wallet, program, txid, tx_date,
       CASE WHEN c.role IS NULL THEN 'missed'
            WHEN e.role IS NULL THEN 'spurious'
            WHEN c.tx_type IS DISTINCT FROM e.tx_type THEN 'label'
            WHEN c.ada_amount <> e.ada_amount THEN 'coin'
            WHEN c.token_amount <> e.token_amount THEN 'token' END AS difference,
       c.ada_amount AS classic_ada, e.ada_amount AS exact_ada,
       c.token_amount AS classic_tokens, e.token_amount AS exact_tokens
FROM classic_ledger c FULL JOIN exact_ledger e USING (wallet, program, txid, tx_date)
WHERE difference IS NOT NULL
