"""Column expressions for turning lines of text into words.

A token is a maximal run of characters other than the six ASCII whitespace
characters (space, tab, line feed, vertical tab, form feed, carriage return);
no-break and other Unicode spaces do not split. A token's word is the token
lower-cased with the full Unicode mapping (Spark's ICU root-locale mapping, so
no locale applies), then with every character outside a-z deleted. Lowering
comes first, so U+0130 keeps its 'i' and the Kelvin sign becomes 'k'.

All of these stay inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters that separate tokens, as a Java regex class body.
WHITESPACE_CLASS = r" \t\n\x0B\f\r"
WHITESPACE_RUN = rf"[{WHITESPACE_CLASS}]+"
LEADING_WHITESPACE = rf"^[{WHITESPACE_CLASS}]+"
NON_LETTER = "[^A-Za-z]"
# Everything a lower-cased line loses when only its words and separators are kept.
NON_LETTER_NON_SPACE = rf"[^a-z{WHITESPACE_CLASS}]"
LETTER_RUN = "[a-z]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_pieces(text: Column | str) -> Column:
    """Pieces of a line after removing leading whitespace and splitting at runs.

    Every piece but possibly the last is a token; a trailing empty piece marks
    trailing whitespace. Exploding this and filtering out empty strings is the
    code-generated way to get tokens with their positions.
    """
    return F.split(F.regexp_replace(_col(text), LEADING_WHITESPACE, ""), WHITESPACE_RUN)


def lowercase(c: Column | str) -> Column:
    """Full Unicode lower-casing, the same in every locale."""
    return F.lower(_col(c))


def strip_non_letters(c: Column | str) -> Column:
    """Delete every character that is not an ASCII letter, keeping case."""
    return F.regexp_replace(_col(c), NON_LETTER, "")


def normalize_word(token: Column | str) -> Column:
    """A token's word: lower-case first, then delete non-letters (may be empty)."""
    return strip_non_letters(lowercase(token))


def line_words(text: Column | str) -> Column:
    """Array of the non-empty words of a line, in token order.

    Equivalent to splitting, normalising each token and dropping empty words,
    but done on the whole line: lower-casing never creates or removes ASCII
    whitespace, so after deleting everything except a-z and whitespace every
    non-empty word is exactly one maximal run of letters.
    """
    kept = F.regexp_replace(F.lower(_col(text)), NON_LETTER_NON_SPACE, "")
    return F.regexp_extract_all(kept, F.lit(LETTER_RUN), F.lit(0))


def token_count(text: Column | str) -> Column:
    """Number of tokens in a line."""
    return F.regexp_count(_col(text), F.lit(rf"[^{WHITESPACE_CLASS}]+"))
