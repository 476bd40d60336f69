"""Reusable DataFrame operators: key resolution, unknown members, top-k, metrics."""

from ledgerline.operators.relational import (
    DEFAULT_BROADCAST_ROWS,
    add_unknown_member,
    broadcast_if_bounded,
    flag_key_present,
    key_set,
    labelled_rows,
    literal_row,
    multiplicity,
    rank_desc,
    resolve_foreign_key,
    top_k,
    unpivot_metrics,
)

__all__ = [
    "DEFAULT_BROADCAST_ROWS",
    "add_unknown_member",
    "broadcast_if_bounded",
    "flag_key_present",
    "key_set",
    "labelled_rows",
    "literal_row",
    "multiplicity",
    "rank_desc",
    "resolve_foreign_key",
    "top_k",
    "unpivot_metrics",
]
