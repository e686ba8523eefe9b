"""Column expressions shared by the cleaning steps and the analyses."""

from rentalytics.functions.parsing import (
    digits_to_int,
    is_exactly,
    strict_iso_date,
)
from rentalytics.functions.sentiment import (
    NEGATORS,
    label_from_score,
    lexicon_score,
    token_pairs,
    token_score,
    tokens,
)

__all__ = [
    "digits_to_int",
    "is_exactly",
    "strict_iso_date",
    "NEGATORS",
    "label_from_score",
    "lexicon_score",
    "token_pairs",
    "token_score",
    "tokens",
]
