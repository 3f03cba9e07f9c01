SELECT wallet, line_no, tx_hash, tx.id AS tx_id FROM saved_lines JOIN tx ON tx.hash = unhex(tx_hash)
