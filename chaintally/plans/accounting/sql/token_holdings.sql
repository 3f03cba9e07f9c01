WITH held AS (
    SELECT address, ident, sum(quantity) AS quantity, count(*) AS outputs,
           sum(sum(quantity)) OVER (PARTITION BY ident) AS all_held
    FROM unspent_outputs JOIN ma_tx_out ON tx_out_id = id GROUP BY address, ident
)
SELECT wallet, ident, lower(hex(policy)) AS policy_hex, lower(hex(name)) AS name_hex, quantity, outputs,
       quantity::DOUBLE / all_held AS share
FROM held JOIN wallets ON wallet = address LEFT JOIN multi_asset ON id = ident
WHERE quantity > 0
