SELECT wallet, line_no, fields[1] AS raw, hex_digits AS tx_hash, tx.id AS tx_id,
       CASE WHEN hex_digits IS NULL THEN 'invalid'
            WHEN tx.id IS NULL THEN 'unknown'
            WHEN row_number() OVER (PARTITION BY wallet, hex_digits ORDER BY line_no) > 1 THEN 'repeat'
            ELSE 'ok' END AS status
FROM saved_lines LEFT JOIN tx ON tx.hash = unhex(hex_digits)
WHERE line <> ''
