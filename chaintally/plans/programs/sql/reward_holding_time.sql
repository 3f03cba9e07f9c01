SELECT program,
       CASE WHEN later.tx_time IS NULL THEN 'unspent'
            WHEN later.tx_time < p.tx_time + INTERVAL 24 HOUR THEN 'day'
            WHEN later.tx_time < p.tx_time + INTERVAL 7 DAY THEN 'week'
            WHEN later.tx_time < p.tx_time + INTERVAL 30 DAY THEN 'month'
            ELSE 'longer' END AS bucket,
       count(*) AS outputs, sum(o.value) AS value,
       count(*) / sum(count(*)) OVER (PARTITION BY program) AS share
FROM payouts p JOIN tx_out o ON o.tx_id = p.tx_id AND o.address = p.wallet
LEFT JOIN spent_outputs s ON s.id = o.id
LEFT JOIN dated later ON later.tx_id = s.tx_id
GROUP BY program, bucket
