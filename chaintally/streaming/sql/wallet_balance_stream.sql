SELECT wallet, count(*) AS outputs, sum(o.value) AS received, count(u.id) AS unspent_outputs,
       coalesce(sum(u.value), 0) AS balance
FROM wallets JOIN tx_out o ON o.address = wallet LEFT JOIN unspent_outputs u ON u.id = o.id
GROUP BY wallet
