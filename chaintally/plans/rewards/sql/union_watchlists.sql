SELECT program, string_agg(DISTINCT role, ', ' ORDER BY role) AS roles,
       string_agg(DISTINCT address, ', ' ORDER BY address) AS addresses,
       (SELECT count(*) FROM program_tx_ids p WHERE p.program = w.program) AS txs
FROM watchlist w GROUP BY program
