"""Byte, text, base64 and JSON codecs as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

# Standard base64 alphabet, with at most two padding characters at the end.
# Spark's decoder skips stray spaces, so the alphabet is checked first.
_BASE64_TEXT = r"^[A-Za-z0-9+/]*={0,2}\z"


def as_text(col: Column | str) -> Column:
    """Read record bytes as UTF-8 text; null stays null."""
    return F.col(col).cast("string") if isinstance(col, str) else col.cast("string")


def utf8_text(data: Column | str) -> Column:
    """Bytes as text when they are valid UTF-8, else null."""
    return F.try_validate_utf8(as_text(data))


def json_object(text: Column, schema: StructType) -> Column:
    """The fields of a JSON object; null for other JSON, broken text or null.

    The text is parsed once, as the first element of an array whose second one holds a hash of
    the text. Where the text breaks off or goes on after its end, the parser doesn't find just
    these two. Single quotes and numbers such as NaN aren't JSON.
    """
    mark = F.xxhash64(text)
    elements = ArrayType(StructType([*schema.fields, StructField("_end", LongType())]))
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":'), mark.cast("string"), F.lit("}]")), elements, options)
    whole = F.filter(F.array(parsed), lambda x: (F.size(x) == 2) & (x[1]["_end"] == mark) & x[0].isNotNull())
    return F.get(F.transform(whole, lambda x: F.struct(*[x[0][name].alias(name) for name in schema.names])), 0)


def decode_base64_strict(text: Column) -> Column:
    """Decode standard base64 with optional padding; null when invalid.

    Any character outside the alphabet, a wrong padding or an impossible length
    gives null instead of an error, so one bad record cannot stop a stream.
    """
    return F.when(text.rlike(_BASE64_TEXT), F.try_to_binary(text, F.lit("base64")))


def keyed_json(*cols: str | Column) -> Column:
    """Pack columns, in the given order, into one JSON object; null fields are left out."""
    return F.to_json(F.struct(*cols))
