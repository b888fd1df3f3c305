"""Column expressions shared by the models: text cleaning, defaults, money."""

from tallyhouse.functions.text import SPACE_CHARACTERS, clean_code, clean_text, unicode_lower
from tallyhouse.functions.values import as_money, money_sum, sum_money, zero_if_null

__all__ = [
    "SPACE_CHARACTERS",
    "as_money",
    "clean_code",
    "clean_text",
    "money_sum",
    "sum_money",
    "unicode_lower",
    "zero_if_null",
]
