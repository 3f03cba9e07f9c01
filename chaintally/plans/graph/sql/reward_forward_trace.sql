WITH RECURSIVE onward AS MATERIALIZED (
    SELECT s.id, o.id AS next_id, o.value::DOUBLE / sum(o.value) OVER (PARTITION BY s.id) AS share
    FROM spent_outputs s JOIN tx_out o USING (tx_id) WHERE o.value > 0
),
amounts(step, id, amount) AS (
    SELECT 0, id, value::DOUBLE FROM distributed WHERE program = 'coin_airdrop'
    UNION ALL
    SELECT step + 1, coalesce(next_id, id), sum(amount * coalesce(share, 1))
    FROM amounts LEFT JOIN onward USING (id) WHERE step < 4 GROUP BY ALL
)
SELECT address, sum(amount) AS traced,
       coalesce(sum(amount) FILTER (id IN (SELECT id FROM unspent_outputs)), 0) AS traced_unspent
FROM amounts JOIN tx_out USING (id) WHERE step = 4 GROUP BY address HAVING sum(amount) > 0
