SELECT *, row_number() OVER (
           PARTITION BY wallet ORDER BY tx_type = 'INDY rewards withdraw' DESC, tx_date DESC, txid
       ) AS position
FROM staking_rows
