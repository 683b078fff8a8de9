"""Column expressions shared by the ledger operators (all JVM-side)."""

from ledgerloom.functions.money import cents, format_usd, from_cents, money, round_money
from ledgerloom.functions.text import (clean_text, cut_to_width, sql_collate_key, tag_key,
                                       utf16_length)
from ledgerloom.functions.dates import month_start, next_run_after

__all__ = [
    "cents", "format_usd", "from_cents", "money", "round_money",
    "clean_text", "cut_to_width", "sql_collate_key", "tag_key", "utf16_length",
    "month_start", "next_run_after",
]
