"""Readers for the stored tables and the delivered text files, and sinks for results."""

from cardwatch.sources.lines import (
    atm_line_checks,
    load_atms,
    load_transactions,
    parse_transaction_lines,
    rejected_files,
    split_fields,
    transaction_file_report,
    transaction_line_checks,
    validate_atm_lines,
    validate_transaction_lines,
)
from cardwatch.sources.sinks import write_table, write_text_lines
from cardwatch.sources.tables import read_table, table_path
from cardwatch.sources.textfiles import read_text_lines

__all__ = [
    "atm_line_checks",
    "load_atms",
    "load_transactions",
    "parse_transaction_lines",
    "read_table",
    "read_text_lines",
    "rejected_files",
    "split_fields",
    "table_path",
    "transaction_file_report",
    "transaction_line_checks",
    "validate_atm_lines",
    "validate_transaction_lines",
    "write_table",
    "write_text_lines",
]
