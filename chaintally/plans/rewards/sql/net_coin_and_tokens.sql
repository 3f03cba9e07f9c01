SELECT wallet, tx_id, weighted_net * 0.000001 AS ada_amount, token_net * 0.000001 AS token_amount
FROM classic_measures
