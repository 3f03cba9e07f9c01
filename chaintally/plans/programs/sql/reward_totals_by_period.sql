SELECT program, period, count(*) AS payouts, count(DISTINCT tx_id) AS txs,
       count(DISTINCT wallet) AS wallets, sum(amount) AS total, max(amount) AS largest
FROM (SELECT *, unnest([month, left(month, 4), 'all']) AS period FROM payouts) GROUP BY ALL
