SELECT wallet, direction,
       row_number() OVER (PARTITION BY wallet, direction ORDER BY txs DESC, counterparty)::INT AS position,
       counterparty, txs, counterparty IN (SELECT address FROM watchlist) AS is_program
FROM (
    SELECT wallet, if(w.net > 0, 'from', 'to') AS direction, address AS counterparty, count(*) AS txs
    FROM wallet_flows w JOIN coin_flows c ON c.tx_id = w.tx_id AND sign(w.net) * sign(c.net) = -1
    GROUP BY ALL
)
QUALIFY position <= 5
