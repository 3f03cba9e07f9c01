WITH refreshes AS (
    SELECT unnest(generate_series(TIMESTAMP '2023-04-01', '2024-07-01', INTERVAL 3 MONTH)) AS seen_until
    UNION ALL SELECT TIMESTAMP 'infinity'
),
seen AS (SELECT * FROM wallet_history JOIN refreshes ON timestamp < seen_until),
appended AS (
    -- A refresh leaves the mark at the highest block that it or an earlier one has seen.
    SELECT * FROM seen
    JOIN (SELECT wallet, seen_until,
                 lag(max(block_id)) OVER (PARTITION BY wallet ORDER BY seen_until) AS mark
          FROM seen GROUP BY wallet, seen_until) USING (wallet, seen_until)
    WHERE mark IS NULL OR block_id > mark
)
SELECT wallet, count(*) FILTER (isfinite(seen_until)) AS compacted_rows,
       count(*) FILTER (isinf(seen_until)) AS new_rows,
       count(DISTINCT tx_hash) AS distinct_txs, max(block_id) AS mark
FROM appended GROUP BY wallet
