"""Column expressions: label normalisation, strict casts and exact money arithmetic."""

from strata.functions.money import cents, money_sum, plain_decimal, ratio
from strata.functions.text import normalize_label, trim_unicode_spaces
from strata.functions.typing import to_double, to_int

__all__ = [
    "cents",
    "money_sum",
    "normalize_label",
    "plain_decimal",
    "ratio",
    "to_double",
    "to_int",
    "trim_unicode_spaces",
]
