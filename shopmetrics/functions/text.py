"""Word tokens for title and product-name search, and match highlighting.

A token is a maximal run of Unicode letters and digits, lower-cased, except
that every Han character is a token by itself.  Text is split first and each
token lower-cased afterwards, so lower-casing can never merge or split tokens.
All of it runs as built-in regular-expression and higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One Han character, or a run of letters/digits that are not Han.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"
# Pieces that together rebuild the text: tokens, and runs of anything else.
PIECE_PATTERN = TOKEN_PATTERN + r"|[^\p{L}\p{N}]+"


def tokens(text: Column) -> Column:
    """Array of lower-cased tokens; null for null text."""
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))


def query_tokens(query: str) -> Column:
    """Tokens of a literal query, folded to a constant by the optimizer."""
    return F.array_distinct(tokens(F.lit(query)))


def shares_token(text: Column, query: str) -> Column:
    """True when ``text`` has a token of ``query``; false for null text or a tokenless query."""
    return F.coalesce(F.arrays_overlap(tokens(text), query_tokens(query)), F.lit(False))


def highlight(text: Column, query: str, pre: str = "<em>", post: str = "</em>") -> Column:
    """Wrap each token of ``text`` equal to a query token in tags, keeping its case.

    The text is cut into pieces that concatenate back to it exactly; only
    pieces that are matching tokens are wrapped.
    """
    q = query_tokens(query)
    pieces = F.regexp_extract_all(text, F.lit(PIECE_PATTERN), 0)
    marked = F.transform(
        pieces,
        lambda p: F.when(F.array_contains(q, F.lower(p)), F.concat(F.lit(pre), p, F.lit(post))).otherwise(p),
    )
    return F.array_join(marked, "")
