"""Column expressions shared by the jobs."""

from geotally.functions.formatting import two_decimals
from geotally.functions.geometry import euclidean_distance, is_finite
from geotally.functions.text import (
    line_words,
    lowercase,
    normalize_word,
    strip_non_letters,
    token_count,
)

__all__ = [
    "euclidean_distance", "is_finite", "line_words", "lowercase", "normalize_word",
    "strip_non_letters", "token_count", "two_decimals",
]
