"""Column expressions over post text: keyword matching and cleaning."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The keywords tracked by default, matched as upper-case substrings.
DEFAULT_KEYWORDS: tuple[str, ...] = (
    "TRUMP", "MAGA", "DICTATOR", "IMPEACH", "SWAMP", "DRAIN", "CHANGE",
)


def normalise_keywords(keywords: Iterable[str]) -> list[str]:
    """Upper-case, non-empty keywords, first occurrence kept; spaces around them count."""
    seen: dict[str, None] = {}
    for k in keywords:
        k = (k or "").upper()
        if k:
            seen.setdefault(k, None)
    return list(seen)


def _quote(literal: str) -> str:
    """Quote a literal for a Java regular expression."""
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def keyword_pattern(keywords: Sequence[str]) -> str | None:
    """One alternation over the keywords, or None when there are none."""
    kws = normalise_keywords(keywords)
    if not kws:
        return None
    return "(?:" + "|".join(_quote(k) for k in kws) + ")"


def mentions_any(text: Column, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> Column:
    """True when the upper-cased text contains any keyword as a substring.

    ``upper`` applies the full Unicode mapping (``ſ`` gives ``S``, ``ı`` gives
    ``I``), which a case-insensitive regex would not. One alternation keeps
    the text expression to a single copy when the filter is pushed down.
    An empty keyword list matches nothing; NULL text gives NULL.
    """
    pattern = keyword_pattern(keywords)
    if pattern is None:
        return F.when(text.isNotNull(), F.lit(False))
    return F.upper(text).rlike(pattern)


def matched_keywords(text: Column, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> Column:
    """Array of the (upper-case) keywords that the text contains."""
    upper = F.upper(text)
    kws = normalise_keywords(keywords)
    if not kws:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(upper.contains(k), F.lit(k)) for k in kws]))


def ascii_sanitize(text: Column) -> Column:
    """Replace every maximal run of non-ASCII code points with one space.

    Nothing else changes: no trimming; case, punctuation, tabs and newlines stay.
    """
    return F.regexp_replace(text, r"[^\x00-\x7F]+", " ")


# Python-compatible white space: the class that ends a link in strip_markup.
_WS_CLASS = r"\s\p{javaWhitespace}\x{85}\x{A0}\x{2007}\x{202F}"
_MARKUP = (
    r"@[A-Za-z0-9]+"                      # a mention, up to the first non-alphanumeric
    r"|[^0-9A-Za-z \t]"                   # any one character that is not alnum, space or tab
    rf"|[A-Za-z0-9_]+://[^{_WS_CLASS}]+"  # a link
)


def strip_markup(text: Column) -> Column:
    """Optional cleaner: drop mentions, links and non-alphanumerics.

    Each match (first alternative wins at each position) becomes a space;
    then runs of white space collapse to one space with no ends.
    """
    spaced = F.regexp_replace(text, _MARKUP, " ")
    return F.regexp_replace(F.btrim(spaced, F.lit(" \t")), r"[ \t]+", " ")
