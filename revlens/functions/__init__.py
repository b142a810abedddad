"""Column expressions shared by every operator: labels, text measures and key hashes."""

from revlens.functions.hashing import unit_hash
from revlens.functions.labels import (
    binary_label,
    display_class,
    helpfulness_ratio,
    is_trainable,
    is_verified,
    sentiment,
    title_first,
)
from revlens.functions.text import (
    review_length,
    space_word_count,
    whitespace_word_count,
)

__all__ = [
    "binary_label",
    "display_class",
    "helpfulness_ratio",
    "is_trainable",
    "is_verified",
    "review_length",
    "sentiment",
    "space_word_count",
    "title_first",
    "unit_hash",
    "whitespace_word_count",
]
