SELECT wallet, tx_id, spent FROM wallet_flows WHERE spends
