SELECT address, tx_id, received, spent, net * 0.000001 AS ada_amount FROM coin_flows
