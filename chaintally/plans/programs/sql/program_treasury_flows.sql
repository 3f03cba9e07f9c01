SELECT program, tx_time::DATE AS day, count(*) AS txs,
       coalesce(sum(net) FILTER (net > 0), 0) AS inflow, coalesce(sum(-net) FILTER (net < 0), 0) AS outflow,
       sum(sum(net)) OVER (PARTITION BY program ORDER BY day) AS closing_balance
FROM (SELECT program, tx_id, sum(net) AS net FROM coin_flows JOIN program_addresses USING (address)
      GROUP BY ALL)
JOIN dated USING (tx_id) GROUP BY program, day
