"""Text transforms built from native column functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F

# The default clean-up for free-text notes: collapse white-space runs, then trim.
DEFAULT_NOTE_RULES: list[tuple[str, str]] = [
    (r"\s+", " "),
    (r"^ | $", ""),
]


def regex_replace_all(col: F.Column, rules: Sequence[tuple[str, str]]) -> F.Column:
    """Apply ``(pattern, replacement)`` pairs in order; each sees the previous result.

    Patterns are Java regular expressions (``(?U)`` is added so classes such as
    ``\\s`` are Unicode aware); replacements use ``$1`` for groups.
    """
    out = col
    for pattern, replacement in rules:
        out = F.regexp_replace(out, F.lit("(?U)" + pattern), F.lit(replacement))
    return out


def recode_pairs(col: F.Column, sources: Sequence[str | None], targets: Sequence[str | None]) -> F.Column:
    """Replace values pair by pair in list order, so a -> b then b -> c turns a into c.

    Either side of a pair may be ``None`` (null). Matching is exact.
    """
    if len(sources) != len(targets):
        raise ValueError(f"recode lists differ in length: {len(sources)} sources, {len(targets)} targets")
    out = col
    for src, dst in zip(sources, targets):
        target = F.lit(dst).cast("string")
        test = out.isNull() if src is None else out.eqNullSafe(F.lit(src))
        out = F.when(test, target).otherwise(out)
    return out


def capitalize_words(col: F.Column, strict: bool = False) -> F.Column:
    """Turn ``_`` and ``.`` into spaces and upper-case the first letter of each word.

    Words are split on single spaces, so empty words stay empty. With ``strict`` the
    rest of each word is lowered; otherwise it keeps its case.
    """
    spaced = F.regexp_replace(col, r"[_.]", " ")
    words = F.split(spaced, " ", -1)

    def cap(w: F.Column) -> F.Column:
        rest = F.substring(w, 2, 1 << 30)
        return F.concat(F.upper(F.substring(w, 1, 1)), F.lower(rest) if strict else rest)

    return F.array_join(F.transform(words, cap), " ")
