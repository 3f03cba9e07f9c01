WITH paid AS (
    SELECT wallet, date_trunc('month', tx_time) AS first_day, sum(amount) AS total
    FROM payouts WHERE program = 'coin_airdrop' GROUP BY ALL
)
SELECT b.wallet, strftime(b.first_day + INTERVAL 1 MONTH, '%Y-%m') AS first_month,
       strftime(a.first_day - INTERVAL 1 MONTH, '%Y-%m') AS last_month,
       (date_diff('month', b.first_day, a.first_day) - 1)::INT AS months,
       b.total AS amount_before, a.total AS amount_after
FROM paid b ASOF JOIN paid a ON a.wallet = b.wallet AND b.first_day < a.first_day
WHERE months > 0
