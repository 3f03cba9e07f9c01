SELECT wallet, tx_id, ident, received, spent, net FROM token_flows WHERE net <> 0
