WITH idents AS (
    SELECT id AS ident FROM multi_asset UNION SELECT ident FROM ma_tx_mint UNION SELECT ident FROM ma_tx_out
),
kept AS (SELECT ident, address, quantity FROM ma_tx_out JOIN unspent_outputs ON id = tx_out_id)
SELECT *, minted - burned - held AS difference
FROM (
    SELECT ident, ident IN (SELECT id FROM multi_asset) AS known,
           (SELECT coalesce(sum(quantity), 0) FROM ma_tx_mint WHERE ident = i.ident AND quantity > 0) AS minted,
           (SELECT coalesce(-sum(quantity), 0) FROM ma_tx_mint WHERE ident = i.ident AND quantity < 0) AS burned,
           (SELECT coalesce(sum(quantity), 0) FROM kept WHERE ident = i.ident) AS held,
           (SELECT count(DISTINCT address) FROM kept WHERE ident = i.ident AND quantity > 0) AS holders
    FROM idents i
)
