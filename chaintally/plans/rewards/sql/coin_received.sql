SELECT wallet, tx_id, received FROM wallet_flows WHERE receives
