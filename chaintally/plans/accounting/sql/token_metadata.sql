SELECT o.id AS output_id, t.ident, wallet, tx_id, quantity,
       lower(hex(policy)) AS policy_hex, lower(hex(name)) AS name_hex, r.ident AS mint_route_ident,
       CASE WHEN r.ident = t.ident THEN 'same' WHEN r.ident <> t.ident THEN 'misnamed'
            ELSE 'lost' END AS mint_route
FROM ma_tx_out t JOIN tx_out o ON o.id = t.tx_out_id JOIN wallets ON wallet = address
LEFT JOIN multi_asset a ON a.id = t.ident
LEFT JOIN mint_routes r ON r.id = t.ident
