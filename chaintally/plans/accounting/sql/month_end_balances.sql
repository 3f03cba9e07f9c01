SELECT wallet, c.month, count(*) FILTER (w.month = c.month) AS txs,
       coalesce(sum(net) FILTER (w.month = c.month AND net > 0), 0) AS inflow,
       coalesce(sum(-net) FILTER (w.month = c.month AND net < 0), 0) AS outflow,
       sum(net) AS closing_balance
FROM calendar c JOIN wallet_txs w ON w.month <= c.month GROUP BY wallet, c.month
