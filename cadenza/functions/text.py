"""String expressions: field splitting, XML entity codec and separators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Separator between list items in serving documents and request messages.
SEP = "<SEP>"
#: Separator between the fields of one song inside a serving document.
SONGINFO = "<SONGINFO>"


def kept_field_count(fields: Column) -> Column:
    """Number of fields left once trailing empty fields are dropped."""
    def step(acc, x):
        trailing = acc["trailing"] & (x == "")
        return F.struct((acc["n"] + F.when(trailing, 1).otherwise(0)).alias("n"),
                        trailing.alias("trailing"))
    start = F.struct(F.lit(0).alias("n"), F.lit(True).alias("trailing"))
    size = F.size(fields)
    # Most lines end in a field that is not empty, and need no look at the others.
    return F.when(F.get(fields, size - 1) != "", size).otherwise(
        size - F.aggregate(F.reverse(fields), start, step)["n"])


def with_fields(df: DataFrame, col: str, delimiter_regex: str, name: str = "f") -> DataFrame:
    """Add ``name``: ``col`` split on a regular expression, without its
    trailing empty fields; an empty string gives an empty array.

    The split runs once per row in its own projection; the trim is array
    arithmetic on its result.
    """
    split = df.select("*", F.split(F.col(col), delimiter_regex, -1).alias(name))
    f = F.col(name)
    return split.select(*[c for c in split.columns if c != name],
                        F.slice(f, 1, kept_field_count(f)).alias(name))


def is_int32(col: Column) -> Column:
    """True when a string is a decimal integer that fits in 32 bits."""
    return col.rlike(r"^[+-]?[0-9]+\z") & col.try_cast("int").isNotNull()


def xml_escape(col: Column) -> Column:
    """Escape the five XML entities; the ampersand goes first."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    out = F.replace(out, F.lit("<"), F.lit("&lt;"))
    out = F.replace(out, F.lit(">"), F.lit("&gt;"))
    out = F.replace(out, F.lit('"'), F.lit("&quot;"))
    return F.replace(out, F.lit("'"), F.lit("&apos;"))


# Pieces of an escaped string: a character reference, a named entity, a run
# of ordinary text, or a lone ampersand.
_PIECE = r"&#[0-9]+;|&#[xX][0-9a-fA-F]+;|&[A-Za-z]+;|[^&]+|&"


def xml_unescape(col: Column) -> Column:
    """Decode named XML entities and decimal or hex character references.

    The string is cut into pieces and each piece decoded on its own, so one
    pass never decodes the result of another (``&amp;lt;`` becomes ``&lt;``).
    Code points are turned into text through UTF-32, JVM-side.
    """
    def decode(p: Column) -> Column:
        dec = F.regexp_extract(p, r"^&#([0-9]+);$", 1)
        hexa = F.regexp_extract(p, r"^&#[xX]([0-9a-fA-F]+);$", 1)
        code = F.when(dec != "", dec.try_cast("long")).when(
            hexa != "", F.conv(hexa, 16, 10).try_cast("long"))
        as_char = F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
        return (F.when(p == "&amp;", "&").when(p == "&lt;", "<")
                .when(p == "&gt;", ">").when(p == "&quot;", '"')
                .when(p == "&apos;", "'")
                .when(code.between(1, 0x10FFFF), as_char)
                .otherwise(p))

    pieces = F.regexp_extract_all(col, F.lit(_PIECE), 0)
    return F.when(col.isNull(), None).otherwise(
        F.array_join(F.transform(pieces, decode), ""))
