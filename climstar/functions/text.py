"""Parsing of text fields as they arrive from CSV, JSON and workbook files.

Every raw field is text.  These expressions decide whether a field is
missing, whether it is a well-formed number, date or time, and turn it into
a typed value.  They are plain Spark SQL functions, so they run inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters and space (U+0000..U+0020), trimmed at both ends.
_EDGE_CHARS = "".join(chr(i) for i in range(0x21))

# Shapes of well-formed fields, matched after trimming.
SIGNED_INT = r"^-?[0-9]+\z"
UNSIGNED_INT = r"^[0-9]+\z"
UNSIGNED_INT_OR_POINT_ZERO = r"^[0-9]+(\.0)?\z"
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
SHORT_DECIMAL = r"^[+-]?[0-9]{1,6}(\.[0-9]{1,6})?\z"
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# Wide enough to compare a value with its bounds before rounding.
WIDE_DECIMAL = "decimal(38,18)"
# Holds every short decimal exactly in 64 bits, which is much faster to compute with.
NARROW_DECIMAL = "decimal(12,6)"


def ctrl_trim(c: Column) -> Column:
    """Trim U+0000..U+0020 at both ends; Spark's one-argument ``trim``
    strips spaces only.  A character-set trim, not a regular expression.

    Few fields are padded, and trimming looks each edge character up in the whole
    set, so only texts that begin or end below ``!`` (U+0021) are trimmed.
    """
    padded = (c < "!") | (F.substring(c, -1, 1) < "!")
    return F.when(padded, F.btrim(c, F.lit(_EDGE_CHARS))).otherwise(c)


def _pattern_of(word: str) -> str:
    """Anchored regular expression matching ``word`` ignoring case.

    ASCII letters fold as ASCII only; Unicode folding is switched on only for
    a word with other letters (``Grêle``).  For the fixed labels used here
    this accepts exactly the texts whose ``lower`` equals the lower-cased
    word.
    """
    flags = "(?i)" if word.isascii() else "(?iu)"
    return flags + "^" + r"\Q" + word + r"\E\z"


def equals_ignore_case(c: Column, word: str) -> Column:
    """``lower(c) = lower(word)``, NULL when ``c`` is NULL.

    A case-insensitive match instead of ``lower``: Spark's ``lower`` and
    ``upper`` load Unicode case tables on their first use in an executor,
    which costs seconds per JVM; a regular expression match does not.
    """
    return c.rlike(_pattern_of(word))


def label_key(c: Column, labels: list[str]) -> Column:
    """The lower-cased label ``c`` spells in any case; ``lower(c)`` for a
    text that is none of ``labels`` (so always equal to ``lower(c)``)."""
    out = F.lower(c)
    for word in reversed(labels):
        out = F.when(equals_ignore_case(c, word), F.lit(word.lower())
                     ).otherwise(out)
    return F.when(c.isNotNull(), out)


def is_missing(c: Column) -> Column:
    """Null, empty after trimming, or the word ``null`` in any case."""
    return is_missing_text(ctrl_trim(c))


def is_missing_text(t: Column) -> Column:
    """:func:`is_missing` of a field that is already trimmed."""
    return t.isNull() | (t == "") | equals_ignore_case(t, "null")


def present(c: Column) -> Column:
    """Trimmed text, or NULL when the field is missing."""
    t = ctrl_trim(c)
    return F.when(~is_missing(c), t)


def matches(c: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_like(c, F.lit(pattern)), F.lit(False))


def _try_int(c: Column) -> Column:
    return c.try_cast("int")


def valid_int(c: Column, pattern: str = SIGNED_INT) -> Column:
    """True when the trimmed field has the shape and fits a 32-bit int."""
    t = ctrl_trim(c)
    digits = F.regexp_replace(t, r"\.0\z", "")
    return matches(t, pattern) & _try_int(digits).isNotNull()


def to_int(c: Column) -> Column:
    """Integer of a field already known to be valid (``x`` or ``x.0``)."""
    return _try_int(F.regexp_replace(ctrl_trim(c), r"\.0\z", ""))


def to_timestamp_strict(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` calendar time as timestamp_ntz, else NULL.

    The shape test fixes the format; the cast rejects impossible calendar
    values such as 2024-02-30.  Neither depends on the session time zone.
    """
    t = ctrl_trim(c)
    return F.when(matches(t, TIMESTAMP_SHAPE), t.try_cast("timestamp_ntz"))


def round_half_up(c: Column, scale: int, to_type: str) -> Column:
    """Round a decimal half up and narrow it to ``to_type``."""
    return F.round(c, scale).cast(to_type)


def null_outside(c: Column, lo=None, hi=None) -> Column:
    """Keep the value inside ``lo..hi`` (bounds valid), NULL outside."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo).cast(NARROW_DECIMAL))
    if hi is not None:
        cond = cond & (c <= F.lit(hi).cast(NARROW_DECIMAL))
    return F.when(cond, c)


def whitelist(c: Column, allowed: list[str], default: str) -> Column:
    """Trimmed value if it equals an allowed label ignoring case, else default.

    The input's own spelling is kept.
    """
    t = ctrl_trim(c)
    # One pattern for all labels: each folds its letters as in equals_ignore_case.
    words = "|".join(f"(?{'i' if w.isascii() else 'iu'}:\\Q{w}\\E)" for w in allowed)
    return F.when(matches(t, rf"^(?:{words})\z"), t).otherwise(F.lit(default))


def pack(fields: list[Column], sep: str = "|") -> Column:
    """Join fields with ``sep``; a NULL field becomes the text ``null``.

    ``concat_ws`` skips NULLs, so each field is defaulted first.
    """
    return F.concat_ws(sep, *[F.coalesce(f, F.lit("null")) for f in fields])


def unpack(payload: Column, names: Sequence[str], sep: str = "|"
           ) -> list[Column]:
    """The fields of a packed payload, by position.

    The last field is all that follows, so it keeps its own separators.  The
    text ``null`` becomes NULL; a field that is missing is NULL.
    """
    parts = F.split(payload, rf"\Q{sep}\E", len(names))
    fields = [F.try_element_at(parts, F.lit(i + 1)) for i in range(len(names))]
    return [F.when(f != "null", f).alias(n) for f, n in zip(fields, names)]
