"""Explicit schemas for all inputs. Schema inference is never used."""

# The seven tables of a chain index, limited to the columns that the jobs use.
LEDGER_TABLES = {
    "chain_block": "id bigint, time timestamp_ntz",
    "tx": "id bigint, hash binary, block_id bigint, fee decimal(20,0)",
    "tx_out": "id bigint, tx_id bigint, index int, address string, value decimal(20,0)",
    "tx_in": "tx_in_id bigint, tx_out_id bigint, tx_out_index int",
    "ma_tx_out": "tx_out_id bigint, ident bigint, quantity decimal(20,0)",
    "ma_tx_mint": "id bigint, ident bigint, quantity decimal(20,0), tx_id bigint",
    "multi_asset": "id bigint, policy binary, name binary",
}

WALLET_FILES = "file_id bigint, content string"
HISTORY_LINES = "wallet string, line_no bigint, line string"
WATCHLIST_LINES = "program string, role string, line string"
PROGRAM_RULES = (
    "program string, role string, priority int, measure string, positive_only boolean, "
    "label_neg string, label_nonneg string, asset_ident bigint, decimals int, "
    "price_symbol string, holder_policy binary"
)
PRICE_TICKS = "symbol string, quote_time timestamp_ntz, usd decimal(18,8), received_at timestamp_ntz"

# The only nullable feed columns.
OPTIONAL_FEED_COLUMNS = {"line", "usd"}

TABLES = {
    **LEDGER_TABLES,
    "wallet_files": WALLET_FILES,
    "history_lines": HISTORY_LINES,
    "watchlist_lines": WATCHLIST_LINES,
    "program_rules": PROGRAM_RULES,
    "price_ticks": PRICE_TICKS,
}
