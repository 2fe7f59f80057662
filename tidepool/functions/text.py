"""Text helpers: UTF-8 decoding, whitespace splitting, formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.split() defines it: tab to carriage return,
# the four separator controls 0x1C-0x1F, space, next line, no-break space,
# ogham space mark, the en quad to hair space range, line and paragraph
# separators, narrow no-break space, medium mathematical space and the
# ideographic space.  Written as Java regex escapes.
WHITESPACE_CLASS = (
    "\\u0009-\\u000D\\u001C-\\u001F\\u0020\\u0085\\u00A0\\u1680"
    "\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000"
)
WORD_PATTERN = f"[^{WHITESPACE_CLASS}]+"


def decode_utf8(value: Column) -> Column:
    """Bytes to text; null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def split_words(text: Column) -> Column:
    """Array of maximal runs of non-whitespace characters.

    Case and punctuation are kept and no empty word is produced; null text
    gives null.
    """
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))


def append_suffix(text: Column, suffix: str) -> Column:
    """Text with ``suffix`` appended and nothing else changed."""
    return F.concat(text, F.lit(suffix))


def status_code(text: Column) -> Column:
    """An HTTP status written as text (possibly padded) as an integer, null
    when it is not a number."""
    return F.trim(text).try_cast("int")


def random_text(seed: int | None = None) -> Column:
    """A uniform number in [0, 1) as text, different on every evaluation."""
    return F.rand(seed).cast("string")


def stable_random(*keys: Column) -> Column:
    """A number in [0, 1) derived from ``keys``: the same row always gets
    the same number, so a replay reproduces it."""
    h = F.xxhash64(*keys)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
