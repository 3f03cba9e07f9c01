SELECT wallet, txid, tx.id AS tx_id FROM saved_hashes JOIN tx ON tx.hash = unhex(txid)
