WITH paid AS (SELECT * FROM distributed JOIN dated USING (tx_id) WHERE program = 'token_airdrop'),
holders AS (
    SELECT starts.month, o.address, sum(quantity) AS badges
    FROM rules JOIN multi_asset a ON a.policy = holder_policy
    JOIN ma_tx_out t ON t.ident = a.id JOIN tx_out o ON o.id = t.tx_out_id
    JOIN dated made ON made.tx_id = o.tx_id
    JOIN (SELECT month, min(tx_time) AS began FROM paid GROUP BY month) starts ON made.tx_time < began
    WHERE program = 'token_airdrop' AND role = 'coin'
      AND o.address NOT IN (SELECT address FROM watchlist WHERE program = 'token_airdrop')
      AND NOT EXISTS (FROM spent_outputs s JOIN dated d USING (tx_id) WHERE s.id = o.id AND d.tx_time < began)
    GROUP BY ALL HAVING sum(quantity) > 0
)
SELECT month, address, coalesce(h.badges, 0) AS badges, coalesce(p.payments, 0) AS payments,
       CASE WHEN h.badges > 0 AND p.payments > 0 THEN 'paid_holder'
            WHEN h.badges > 0 THEN 'unpaid_holder' ELSE 'paid_non_holder' END AS status
FROM holders h
FULL JOIN (SELECT month, address, count(DISTINCT tx_id) AS payments FROM paid GROUP BY ALL) p
USING (month, address)
