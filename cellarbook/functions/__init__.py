"""Column expressions shared by the operators."""

from cellarbook.functions.casts import nan_to_null, strict_cast
from cellarbook.functions.keys import normalize_key, priority_rank
from cellarbook.functions.money import cents, euros_from_cents, round_half_away

__all__ = [
    "cents",
    "euros_from_cents",
    "nan_to_null",
    "normalize_key",
    "priority_rank",
    "round_half_away",
    "strict_cast",
]
