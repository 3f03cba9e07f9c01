SELECT program, wallet, txid, month, amount, size / count(*) OVER (PARTITION BY program, month) AS weight
FROM (
    SELECT *, count(*) OVER (PARTITION BY program, month) AS size FROM payouts
    QUALIFY row_number() OVER (PARTITION BY program, month ORDER BY sha256(txid || ':' || wallet)) <= 10
)
