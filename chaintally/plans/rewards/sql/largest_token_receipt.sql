SELECT wallet, tx_id, largest_token * 0.000001 AS token_amount
FROM classic_measures JOIN wallet_flows USING (wallet, tx_id) WHERE receives
