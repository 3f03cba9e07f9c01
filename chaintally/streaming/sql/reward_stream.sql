SELECT wallet, program, txid, tx_time, net * 0.000001 AS ada_amount,
       CASE sign(net) WHEN 1 THEN 'gain' WHEN -1 THEN 'cost' ELSE 'even' END AS kind
FROM participation
