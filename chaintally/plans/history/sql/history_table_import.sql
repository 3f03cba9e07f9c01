SELECT wallet, tx_hash, saved_block AS block_id, saved_time AS timestamp,
       count(*) OVER (PARTITION BY wallet, tx_hash) AS line_count
FROM saved_lines
WHERE tx_hash IS NOT NULL AND saved_block IS NOT NULL AND saved_time IS NOT NULL
QUALIFY line_no = max(line_no) OVER (PARTITION BY wallet, tx_hash)
