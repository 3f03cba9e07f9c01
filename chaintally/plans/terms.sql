-- The terms that the statements in the sql folders share.
WITH
stripped_files AS (
    SELECT *, nullif(regexp_replace(content, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS wallet
    FROM wallet_files
),
wallets AS (SELECT DISTINCT wallet FROM stripped_files WHERE wallet IS NOT NULL),
listed_lines AS (
    SELECT program, role, regexp_replace(line, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS address
    FROM watchlist_lines
    WHERE address <> ''
),
watchlist AS (SELECT DISTINCT * FROM listed_lines),
program_addresses AS (SELECT DISTINCT program, address FROM watchlist),
rules AS (
    SELECT *, ([1, 0.1, 0.01, 0.001, 0.0001, 0.00001, 0.000001])[coalesce(decimals, 6) + 1] AS unit
    FROM program_rules
),

-- Only txs with a tx row and a block row can be dated.
dated AS (
    SELECT tx.id AS tx_id, lower(hex(tx.hash)) AS txid, tx.fee, tx.block_id, b.time AS tx_time,
           strftime(b.time, '%Y-%m-%d') AS tx_date, strftime(b.time, '%H:%M') AS tx_minute,
           strftime(b.time, '%Y-%m') AS month
    FROM tx JOIN chain_block b ON b.id = tx.block_id
),
calendar AS (
    SELECT strftime(first_day, '%Y-%m') AS month, first_day
    FROM (SELECT unnest(generate_series(date_trunc('month', min(time)), max(time), INTERVAL 1 MONTH))
          FROM chain_block) AS months(first_day)
),
spent_outputs AS (
    SELECT i.tx_in_id AS tx_id, o.tx_id AS made_by, o.id, o.address, o.value
    FROM tx_in i JOIN tx_out o ON o.tx_id = i.tx_out_id AND o.index = i.tx_out_index
),
unspent_outputs AS (
    SELECT * FROM tx_out o ANTI JOIN tx_in i ON o.tx_id = i.tx_out_id AND o.index = i.tx_out_index
),
sides AS (
    SELECT tx_id, id, address, value, 1 AS sign FROM tx_out
    UNION ALL
    SELECT tx_id, id, address, value, -1 FROM spent_outputs
),
coin_flows AS (
    SELECT address, tx_id,
           coalesce(sum(value) FILTER (sign = 1), 0) AS received,
           coalesce(sum(value) FILTER (sign = -1), 0) AS spent,
           received - spent AS net, max(sign) = 1 AS receives, min(sign) = -1 AS spends
    FROM sides GROUP BY address, tx_id
),
token_flows AS (
    SELECT address AS wallet, tx_id, ident,
           coalesce(sum(quantity) FILTER (sign = 1), 0) AS received,
           coalesce(sum(quantity) FILTER (sign = -1), 0) AS spent,
           received - spent AS net
    FROM sides JOIN ma_tx_out ON tx_out_id = id
    WHERE address IN (SELECT wallet FROM wallets)
    GROUP BY address, tx_id, ident
),
wallet_flows AS (SELECT * EXCLUDE (address) FROM wallets JOIN coin_flows ON address = wallet),
wallet_txs AS (SELECT * FROM wallet_flows JOIN dated USING (tx_id)),
wallet_history AS (
    SELECT wallet, txid AS tx_hash, block_id, tx_time AS timestamp, index AS out_index
    FROM wallets JOIN tx_out ON address = wallet JOIN dated USING (tx_id)
),

mint_routes AS (SELECT m.id, m.ident FROM ma_tx_mint m JOIN multi_asset a ON a.id = m.ident),
classic_measures AS (
    SELECT address AS wallet, tx_id, sum(sign * value) AS weighted_net,
           coalesce(sum(sign * quantity), 0) AS token_net,
           coalesce(max(quantity) FILTER (sign = 1 AND r.id IS NOT NULL), 0) AS largest_token
    FROM sides s
    LEFT JOIN ma_tx_out t ON t.tx_out_id = s.id
    LEFT JOIN mint_routes r ON r.id = t.ident
    WHERE address IN (SELECT wallet FROM wallets)
    GROUP BY address, tx_id
),

role_txs AS (SELECT DISTINCT program, role, tx_id FROM tx_out JOIN watchlist USING (address)),
program_tx_ids AS (SELECT DISTINCT program, tx_id FROM role_txs),
ruled_txs AS (
    SELECT * FROM role_txs JOIN rules USING (program, role)
    QUALIFY row_number() OVER (PARTITION BY program, tx_id ORDER BY priority, role) = 1
),
classic_txs AS (
    SELECT program, tx_id, 'coin' AS role FROM program_tx_ids
    WHERE program IN ('coin_airdrop', 'token_airdrop')
    UNION ALL
    SELECT program, tx_id, max(role) FROM role_txs
    WHERE program = 'staking' AND role IN ('coin', 'token') GROUP BY program, tx_id
),
classic_ledger AS (
    SELECT wallet, program, role, txid, tx_date, tx_minute AS tx_time,
           CASE measure WHEN 'net_coin' THEN net WHEN 'coin_and_tokens' THEN weighted_net
                        ELSE 0 END * 0.000001 AS ada_amount,
           CASE measure WHEN 'largest_token' THEN largest_token WHEN 'coin_and_tokens' THEN token_net
                        ELSE 0 END * 0.000001 AS token_amount,
           if(ada_amount < 0, label_neg, label_nonneg) AS tx_type
    FROM wallet_txs JOIN classic_measures USING (wallet, tx_id) JOIN ruled_txs USING (tx_id)
    WHERE receives AND (ada_amount > 0 OR NOT positive_only)
),
exact_ledger AS (
    SELECT w.wallet, program, role, txid, tx_date, tx_minute AS tx_time,
           if(measure = 'largest_token', 0, w.net) * 0.000001 AS ada_amount,
           if(measure = 'net_coin', 0, coalesce(t.net * unit, 0)) AS token_amount,
           if(ada_amount < 0, label_neg, label_nonneg) AS tx_type
    FROM wallet_txs w JOIN ruled_txs USING (tx_id)
    LEFT JOIN token_flows t ON t.wallet = w.wallet AND t.tx_id = w.tx_id AND ident = asset_ident
    WHERE ada_amount > 0 OR NOT positive_only
),
participation AS (SELECT * FROM wallet_txs JOIN program_tx_ids USING (tx_id)),
payouts AS (SELECT *, net AS amount FROM participation WHERE net > 0),
distributed AS (
    SELECT p.program, o.*
    FROM (SELECT program, tx_id, count(*) AS own FROM spent_outputs JOIN program_addresses USING (address)
          GROUP BY ALL) p
    JOIN (SELECT tx_id, count(*) AS own FROM spent_outputs GROUP BY ALL) USING (tx_id, own)
    JOIN tx_out o USING (tx_id)
    ANTI JOIN program_addresses a ON a.program = p.program AND a.address = o.address
),

saved_lines AS (
    SELECT *, string_split(line, ',') AS fields,
           CASE WHEN regexp_full_match(fields[1], '(\\x)?([0-9a-fA-F]{2})+')
                THEN lower(replace(fields[1], '\x', '')) END AS hex_digits,
           CASE WHEN length(hex_digits) = 64 THEN hex_digits END AS tx_hash,
           CASE WHEN regexp_full_match(fields[2], '[0-9]{1,18}') THEN fields[2]::BIGINT END AS saved_block,
           try_strptime(fields[3], '%Y-%m-%d %H:%M:%S') AS lenient_time,
           CASE WHEN strftime(lenient_time, '%Y-%m-%d %H:%M:%S') = fields[3] AND year(lenient_time) > 0
                THEN lenient_time END AS saved_time
    FROM history_lines
),
marks AS (SELECT wallet, max(saved_block) FILTER (line_no <> 1) AS mark FROM saved_lines GROUP BY wallet),
saved_hashes AS (
    SELECT DISTINCT wallet, tx_hash AS txid FROM saved_lines JOIN wallets USING (wallet)
    WHERE tx_hash IS NOT NULL
),
new_history AS (
    SELECT * FROM wallet_history LEFT JOIN marks USING (wallet)
    WHERE mark IS NULL OR mark = 0 OR block_id > mark
),
saved_program_txs AS (
    SELECT wallet, program, role, txid, tx_date, tx_minute,
           coalesce(received, 0) AS received, coalesce(spent, 0) AS spent, coalesce(net, 0) AS net,
           coalesce(weighted_net, 0) AS weighted_net, coalesce(token_net, 0) AS token_net,
           coalesce(largest_token, 0) AS largest_token
    FROM saved_hashes JOIN dated USING (txid) JOIN classic_txs USING (tx_id)
    LEFT JOIN wallet_flows USING (wallet, tx_id)
    LEFT JOIN classic_measures USING (wallet, tx_id)
),
staking_rows AS (
    SELECT wallet, txid, tx_date,
           if(role = 'token', 0, net) * 0.000001 AS ada_amount,
           if(role = 'token', largest_token, 0) * 0.000001 AS indy_amount,
           CASE WHEN role = 'token' THEN 'INDY rewards withdraw'
                WHEN net < 0 THEN 'Governance vote'
                ELSE 'ADA Rewards withdraw' END AS tx_type
    FROM saved_program_txs WHERE program = 'staking'
),
token_airdrop_rows AS (
    SELECT wallet, txid, tx_date, weighted_net * 0.000001 AS ada_amount, token_net * 0.000001 AS na_amount,
           if(weighted_net < 0, 'Governance vote', 'Bible NFT holder airdrop') AS tx_type
    FROM saved_program_txs WHERE program = 'token_airdrop'
),
run_counts AS (
    SELECT w.wallet, w.program,
           (SELECT count(*) FROM saved_lines l WHERE l.wallet = w.wallet AND line <> '') AS lines_read,
           (SELECT count(hex_digits) FROM saved_lines l WHERE l.wallet = w.wallet) AS hashes_read,
           count(txid) AS matched_txs,
           count(*) FILTER (role = 'token') AS token_rows,
           count(*) FILTER (role = 'coin' AND (w.program <> 'coin_airdrop' OR net > 0)) AS coin_rows
    FROM (SELECT wallet, unnest(['coin_airdrop', 'staking', 'token_airdrop']) AS program FROM wallets) w
    LEFT JOIN saved_program_txs USING (wallet, program)
    GROUP BY w.wallet, w.program
),

quotes AS (
    SELECT * FROM price_ticks WHERE usd > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, quote_time ORDER BY received_at DESC, usd DESC) = 1
),
coin_quotes AS (SELECT quote_time, usd FROM quotes WHERE symbol = 'COIN'),
gain_pieces AS (
    WITH moves AS (
        SELECT wallet, txid, tx_time::DATE AS day, net, usd,
               sum(abs(net)) OVER (PARTITION BY wallet, sign(net) ORDER BY tx_time, tx_id) AS last_unit,
               last_unit - abs(net) + 1 AS first_unit
        FROM wallet_txs ASOF LEFT JOIN coin_quotes ON quote_time <= tx_time
    )
    SELECT d.wallet, d.txid AS disposal_txid, a.txid AS acquisition_txid,
           least(a.last_unit, d.last_unit) - greatest(a.first_unit, d.first_unit) + 1 AS units,
           (d.day - a.day)::INT AS held_days,
           units::DOUBLE / 1e6 * a.usd AS cost_usd, units::DOUBLE / 1e6 * d.usd AS proceeds_usd
    FROM moves d JOIN moves a
      ON a.wallet = d.wallet AND a.first_unit <= d.last_unit AND d.first_unit <= a.last_unit
    WHERE d.net < 0 AND a.net > 0
),

payment_edges AS (
    SELECT s.address AS src, o.address AS dst, count(DISTINCT tx_id) AS weight
    FROM spent_outputs s JOIN tx_out o USING (tx_id)
    WHERE s.address <> o.address GROUP BY ALL
),
owners AS (
    WITH RECURSIVE links AS MATERIALIZED (
        SELECT DISTINCT a.address, b.address AS other
        FROM spent_outputs a JOIN spent_outputs b USING (tx_id)
        WHERE tx_id NOT IN (SELECT tx_id FROM spent_outputs JOIN watchlist USING (address))
    ),
    lowest(address, owner) USING KEY (address) AS (
        SELECT DISTINCT address, address FROM tx_out
        UNION ALL
        SELECT links.other, min(lowest.owner)
        FROM lowest JOIN links USING (address) JOIN recurring.lowest known ON known.address = links.other
        WHERE lowest.owner < known.owner GROUP BY links.other
    )
    SELECT * FROM lowest
)
