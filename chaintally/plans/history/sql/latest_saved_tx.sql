SELECT m.wallet, m.mark AS block_id, line_no, fields[1] AS tx_hash, fields[3] AS saved_time
FROM marks m LEFT JOIN saved_lines l ON l.wallet = m.wallet AND saved_block = mark AND line_no <> 1
QUALIFY row_number() OVER (PARTITION BY m.wallet ORDER BY line_no) = 1
