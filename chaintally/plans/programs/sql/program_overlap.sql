WITH members AS (
    SELECT program, wallet, min(tx_time) AS joined, count(*) OVER (PARTITION BY program) AS size
    FROM participation GROUP BY program, wallet
)
SELECT a.program AS program_a, b.program AS program_b, a.size AS wallets_a, b.size AS wallets_b,
       count(*) AS common, count(*) / (a.size + b.size - count(*)) AS jaccard,
       count(*) FILTER (a.joined < b.joined) AS a_first, count(*) FILTER (b.joined < a.joined) AS b_first
FROM members a JOIN members b ON a.wallet = b.wallet AND a.program < b.program
GROUP BY a.program, b.program, a.size, b.size
