WITH events AS (
    SELECT *, row_number() OVER (PARTITION BY wallet ORDER BY tx_time, tx_id) AS place
    FROM wallet_txs JOIN classic_txs USING (tx_id) WHERE program = 'staking'
),
votes AS (SELECT * FROM events WHERE role = 'coin' AND net < 0),
claims AS (
    SELECT *, lag(place, 1, 0) OVER (PARTITION BY wallet ORDER BY place) AS previous
    FROM events WHERE role = 'token'
)
SELECT c.wallet, c.txid, c.tx_time, arg_max(v.txid, v.place) AS vote_txid, max(v.tx_time) AS vote_time,
       count(*) FILTER (v.place > c.previous) AS votes_since_claim,
       CASE WHEN votes_since_claim > 0 THEN 'voted' WHEN vote_time IS NULL THEN 'never_voted'
            ELSE 'no_new_vote' END AS status
FROM claims c LEFT JOIN votes v ON v.wallet = c.wallet AND v.place < c.place
GROUP BY c.wallet, c.txid, c.tx_time
