WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT address, count(*) OVER () AS n,
           (SELECT count(*) FROM payment_edges WHERE dst = address) AS payers,
           (SELECT count(*) FROM payment_edges WHERE src = address) AS payees
    FROM (SELECT DISTINCT address FROM tx_out)
),
shares AS MATERIALIZED (
    SELECT src, dst, weight / sum(weight) OVER (PARTITION BY src) AS share FROM payment_edges
),
scores(step, address, score, payers, payees) AS (
    SELECT 0, address, 1 / n, payers, payees FROM nodes
    UNION ALL
    SELECT step + 1, address, 0.15 / n + 0.85 * (coalesce(sent, 0) + coalesce(stranded, 0) / n), payers, payees
    FROM nodes
    JOIN (SELECT step, sum(score) FILTER (payees = 0) AS stranded FROM scores GROUP BY step) ON step < 15
    LEFT JOIN (SELECT dst, sum(score * share) AS sent FROM scores JOIN shares ON src = address GROUP BY dst)
      ON dst = address
)
SELECT address, score, payers, payees FROM scores WHERE step = 15
