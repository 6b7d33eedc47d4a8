"""Column expressions built from Spark's own functions.

Each helper returns a `Column`, so it works unchanged on batch tables and on
streams, and stays inside whole-stage code generation (no Python UDFs).
"""

from riskstream.functions.codecs import (
    as_text,
    decode_base64_strict,
    json_object,
    keyed_json,
    utf8_text,
)
from riskstream.functions.text import birth_year, normalize_email, strip_white_space, usable
from riskstream.functions.time import (
    hour_start,
    iso_instant,
    seconds_between,
    utc_date,
)

__all__ = [
    "as_text",
    "birth_year",
    "decode_base64_strict",
    "hour_start",
    "iso_instant",
    "json_object",
    "keyed_json",
    "normalize_email",
    "seconds_between",
    "strip_white_space",
    "usable",
    "utc_date",
    "utf8_text",
]
