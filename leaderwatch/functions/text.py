"""Case rules, suffixes, defaults and small text parsers as column expressions.

Three case rules are in use and must not be mixed up:

* :func:`ascii_upper` folds ASCII letters only, the rule for user-id joins;
* :func:`title_case` upper-cases every letter that follows a non-letter;
* ``lower`` (Unicode) is the equality the spreadsheets use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"
UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_upper(c) -> Column:
    """Upper-case ASCII letters only; every other character is unchanged."""
    return F.translate(_col(c), LOWER_ASCII, UPPER_ASCII)


def title_case(c) -> Column:
    """Upper-case each letter at the start or after a non-letter, lower-case the rest.

    ``o'neil`` gives ``O'Neil``, ``mary-jane SMITH`` gives ``Mary-Jane Smith``
    and ``a1b c`` gives ``A1B C``. Letters are Unicode letters; white space is
    kept. Unlike ``initcap``, an apostrophe or digit starts a new word.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(runs, lambda r: F.when(
        r.rlike(r"^\p{L}"),
        F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
    ).otherwise(r))
    return F.when(_col(c).isNull(), F.lit(None)).otherwise(F.array_join(cased, ""))


def suffix_if(flag, name, n) -> Column:
    """``name`` followed by the integer ``n`` when ``flag`` holds, else ``name``."""
    return F.when(_col(flag), F.concat(_col(name), _col(n).cast("string"))).otherwise(_col(name))


def relative_change(prev, cur) -> Column:
    """|prev - cur| / prev, null when prev is 0 or null."""
    return F.abs(F.try_divide(_col(prev) - _col(cur), _col(prev)).cast("double"))


def percent(x, places: int = 2) -> Column:
    return F.bround(_col(x) * 100, places)


def text_after(c, marker: str) -> Column:
    """Everything after the first ``marker``; null when the marker is absent."""
    pos = F.instr(_col(c), marker)
    return F.when(pos > 0, F.substring(_col(c), pos + len(marker), F.lit(1 << 30)))


def _with_length(value: Column) -> Column:
    return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))


def row_digest(rows: DataFrame) -> Column:
    """16 bytes that stand for a whole row of ``rows``: half of the SHA-256 of all its values.

    Rows have the same digest if they are equal, with nulls equal to nulls and lists
    compared element by element. Every value is digested with its length, so that
    text that moves from one column to the next makes a difference.
    """
    values = []
    for field in rows.schema.fields:
        value = F.col(field.name)
        if isinstance(field.dataType, T.ArrayType):
            value = F.array_join(F.transform(value.cast("array<string>"), _with_length), "")
        elif isinstance(field.dataType, T.TimestampType):
            value = F.unix_micros(value)
        values.append(_with_length(value.cast("string")))
    return F.substring(F.unhex(F.sha2(F.concat(*values).cast("binary"), 256)), 1, 16)
