"""Column expressions shared by the operators."""

from tabwise.functions.expressions import (
    as_value,
    col,
    column_types,
    is_floating,
    is_numeric,
    is_string,
    is_train_row,
    keyed_split,
    missing,
    resolve_columns,
    round_half_up,
    simple_type,
    to_long,
    utc_date,
)

__all__ = [
    "as_value", "col", "column_types", "is_floating", "is_numeric", "is_string",
    "is_train_row", "keyed_split", "missing", "resolve_columns", "round_half_up",
    "simple_type", "to_long", "utc_date",
]
