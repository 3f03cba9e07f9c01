SELECT wallet, line_no, line, tx_hash, saved_block, saved_time FROM saved_lines
