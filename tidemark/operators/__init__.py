"""DataFrame-to-DataFrame operators: validation, newest-per-key selection,
key merges and sync cursors."""

from tidemark.operators.latest import latest_per_key
from tidemark.operators.marks import EMPTY_MARK, high_water_mark, newer_than
from tidemark.operators.merge import merge_newest, upsert
from tidemark.operators.quality import Rule, reasons, violations

__all__ = [
    "EMPTY_MARK",
    "Rule",
    "high_water_mark",
    "latest_per_key",
    "merge_newest",
    "newer_than",
    "reasons",
    "upsert",
    "violations",
]
