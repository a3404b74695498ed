"""Text expressions: white space as Python's ``str.split`` sees it, escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white-space characters of Python's str.split()/str.strip(), as a regex
# character class that both Java regex and RE2 accept.
WS_CLASS = (r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
            r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(c, f"^{WS_CLASS}+|{WS_CLASS}+$", "")


def rstrip_ws(c: Column) -> Column:
    """Remove trailing white space."""
    return F.regexp_replace(c, f"{WS_CLASS}+$", "")


# The same characters as a plain string, for the faster character mapping.
WS_CHARS = "".join(chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680,
                                     *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def whitespace_tokens(c: Column) -> Column:
    """Maximal runs of non-white-space characters, in order; null text gives null.

    Every white-space character is first mapped to a plain space
    (``translate``), then the text is split on single spaces and the empty
    pieces are dropped; this avoids running a regex or a per-element
    lambda over long texts.
    """
    spaced = F.translate(c, WS_CHARS, " " * len(WS_CHARS))
    return F.array_remove(F.split(spaced, " "), "")


def html_escape(c: Column) -> Column:
    """Escape the five HTML special characters (``&`` first)."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for ch, ent in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(ch), F.lit(ent))
    return out
