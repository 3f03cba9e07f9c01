SELECT file_id, wallet,
       CASE WHEN content IS NULL THEN 'unreadable'
            WHEN wallet IS NULL THEN 'empty'
            WHEN row_number() OVER (PARTITION BY wallet ORDER BY file_id) > 1 THEN 'repeat'
            WHEN wallet NOT IN (SELECT address FROM tx_out) THEN 'unseen'
            ELSE 'ok' END AS status,
       (SELECT count(*) FROM tx_out WHERE address = wallet) AS outputs
FROM stripped_files
