WITH paid AS (SELECT * FROM distributed JOIN dated USING (tx_id) WHERE program = 'coin_airdrop')
SELECT month, count(DISTINCT tx_id) AS txs, count(DISTINCT address) AS recipients,
       coalesce(sum(value), 0) AS total, min(tx_time) AS first_time, max(tx_time) AS last_time,
       CASE WHEN count(tx_id) = 0 THEN 'missing'
            WHEN day(min(tx_time)) = 15 AND day(max(tx_time)) = 15 THEN 'on_time'
            ELSE 'off_day' END AS status
FROM calendar LEFT JOIN paid USING (month)
WHERE month BETWEEN (SELECT min(month) FROM paid) AND (SELECT max(month) FROM paid)
GROUP BY month
