SELECT wallet, year(tx_time)::INT AS year, if(held_days <= 365, 'short', 'long') AS term,
       sum(units) AS units,
       coalesce(sum(units) FILTER (cost_usd + proceeds_usd IS NULL), 0) AS unpriced_units,
       coalesce(sum(cost_usd) FILTER (proceeds_usd IS NOT NULL), 0) AS cost_usd,
       coalesce(sum(proceeds_usd) FILTER (cost_usd IS NOT NULL), 0) AS proceeds_usd
FROM gain_pieces JOIN dated ON txid = disposal_txid GROUP BY ALL
