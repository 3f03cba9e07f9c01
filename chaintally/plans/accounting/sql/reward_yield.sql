WITH rewarded AS (
    SELECT wallet, year(tx_time)::INT AS year, sum(net) AS rewards
    FROM wallet_txs SEMI JOIN program_tx_ids USING (tx_id) WHERE net > 0 GROUP BY ALL
),
days AS (
    SELECT *, unnest(generate_series(make_date(year, 1, 1), make_date(year, 12, 31), INTERVAL 1 DAY)) AS day
    FROM rewarded
),
closings AS (
    SELECT wallet, date_trunc('day', tx_time) AS day,
           sum(sum(net)) OVER (PARTITION BY wallet ORDER BY day) AS balance
    FROM wallet_txs GROUP BY wallet, day
)
SELECT wallet, year, rewards, sum(coalesce(balance, 0))::DOUBLE / count(*) AS mean_balance,
       CASE WHEN mean_balance > 0 THEN rewards / mean_balance END AS reward_rate
FROM days ASOF LEFT JOIN closings USING (wallet, day) GROUP BY wallet, year, rewards
