SELECT symbol, quote_time::DATE AS day, first(usd ORDER BY quote_time) AS open_usd, max(usd) AS high_usd,
       min(usd) AS low_usd, last(usd ORDER BY quote_time) AS close_usd, count(*) AS quotes
FROM quotes GROUP BY ALL
