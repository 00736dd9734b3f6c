"""Column expressions shared by the operators. All of them are built-in Spark functions,
so they run inside whole-stage code generation; none is a Python UDF."""

from quarry.functions.hashing import hash_split, unit_hash
from quarry.functions.stats import safe_corr
from quarry.functions.text import (
    ACCENT_FOLD_FROM,
    ACCENT_FOLD_TO,
    fold_accents_expr,
    letter_runs,
    split_lines,
    tokens_by_space,
    tokens_by_whitespace,
)

__all__ = [
    "ACCENT_FOLD_FROM", "ACCENT_FOLD_TO", "fold_accents_expr", "hash_split", "letter_runs",
    "safe_corr", "split_lines", "tokens_by_space", "tokens_by_whitespace", "unit_hash",
]
