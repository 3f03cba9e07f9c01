WITH sets AS (
    SELECT wallet, tx_id, count(*) OVER (PARTITION BY wallet) AS size
    FROM wallet_flows WHERE receives QUALIFY size >= 5
)
SELECT a.wallet AS wallet_a, b.wallet AS wallet_b, count(*) AS shared,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.tx_id = b.tx_id AND a.wallet < b.wallet
GROUP BY a.wallet, b.wallet, a.size, b.size
HAVING count(*) >= 0.4 * (a.size + b.size - count(*))
