"""Column expressions on free text: names, titles, addresses and colours.

All are built-in Spark expressions, so they stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property) at either end of a string.
_EDGE_SPACE = r"(?U)\A\s+|\s+\z"
# A token made of ASCII digits only, the whole token.
_ASCII_DIGITS = r"\A[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Remove Unicode white space at both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalise_name(c) -> Column:
    """The form in which names are compared: stripped, then lower-cased."""
    return F.lower(strip_unicode(c))


def split_keep_empty(c, separator: str) -> Column:
    """Split on a literal one-character separator, keeping every empty part.

    Spark returns no parts for an empty string; like other splitters, an
    empty string here is one empty part.
    """
    c = _col(c)
    pattern = "\\" + separator if not separator.isalnum() else separator
    return F.when(c == "", F.array(F.lit(""))).otherwise(F.split(c, pattern, -1))


def title_tokens(title) -> Column:
    """Words of a title split on single spaces, without a leading model year.

    Returns a struct of ``tokens`` and ``year_dropped``. The first token is
    dropped when it is non-empty and made of ASCII digits only.
    """
    raw = split_keep_empty(title, " ")
    first = F.get(raw, 0)
    dropped = first.rlike(_ASCII_DIGITS)
    tokens = F.when(dropped, F.slice(raw, 2, F.size(raw) - 1)).otherwise(raw)
    return F.struct(tokens.alias("tokens"), dropped.alias("year_dropped"))


def title_prefixes(tokens, max_length) -> Column:
    """Normalised word prefixes of a token list, shortest first.

    Each element is a struct of ``n`` (tokens used) and ``text``. Only
    prefixes whose normalised text is at most ``max_length`` characters are
    kept; normalised length never shrinks as a prefix grows, so longer
    prefixes cannot match a shorter alias.
    """
    tokens = _col(tokens)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(tokens), F.lit(1))),
        lambda n: F.struct(n.alias("n"),
                           normalise_name(F.array_join(F.slice(tokens, 1, n), " ")).alias("text")))
    return F.filter(prefixes, lambda p: (F.length(p["text"]) <= max_length) & (F.size(tokens) > 0))


def parse_address(address) -> Column:
    """Split an address into city, postal prefix and country.

    Only an address with exactly three comma-separated parts is split: city
    and country are its outer parts without surrounding white space, and the
    postal prefix is the middle part with every ASCII space removed, cut to
    three characters and upper-cased. Returns a struct of ``three_parts``,
    ``city``, ``postal``, ``country``, and the stripped outer parts' lengths.
    """
    parts = split_keep_empty(address, ",")
    three = F.coalesce(F.size(parts) == 3, F.lit(False))
    city = strip_unicode(F.get(parts, 0))
    country = strip_unicode(F.get(parts, 2))
    postal = F.upper(F.substring(F.replace(F.get(parts, 1), F.lit(" "), F.lit("")), 1, 3))
    return F.struct(
        three.alias("three_parts"),
        F.when(three, city).alias("city"),
        F.when(three, postal).alias("postal"),
        F.when(three, country).alias("country"),
    )


def join_colors(colors) -> Column:
    """A colour list as one text joined by a bare comma; nulls are skipped."""
    return F.array_join(_col(colors), ",")
