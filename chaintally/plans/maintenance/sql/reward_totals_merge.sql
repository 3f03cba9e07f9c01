SELECT wallet, program, year(tx_time)::INT AS year, count(*) AS payouts, sum(amount) AS total,
       max(amount) AS largest, max(tx_time) AS last_time,
       count(DISTINCT (tx_time < TIMESTAMP '2023-09-20', tx_time < TIMESTAMP '2024-06-10'))::INT AS loads
FROM payouts GROUP BY ALL
