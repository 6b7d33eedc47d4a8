"""Which fields JSON messages really have, whatever schemas declare."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_TYPES = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}


def _no_number(text: str) -> None:
    raise ValueError(f"{text} isn't JSON")


def field_types(message: str | None) -> set[tuple[str, str]]:
    """The path and type of every value inside a JSON object; nothing for other texts.

    Names are joined by dots, and the elements of an array have its path and `[]`.
    """
    try:
        root = json.loads(message or "", parse_constant=_no_number)
    except (ValueError, RecursionError):
        return set()
    found, left = set(), [("", root)] if isinstance(root, dict) else []
    while left:
        path, value = left.pop()
        inner = [(f"{path}.{k}" if path else k, x) for k, x in value.items()] if isinstance(value, dict) else [(f"{path}[]", x) for x in value]
        found |= {(name, JSON_TYPES[type(x)]) for name, x in inner}
        left += [x for x in inner if isinstance(x[1], (dict, list))]
    return found


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter((kind, *field) for kind, message in zip(*(batch[x].to_pylist() for x in ("kind", "message"))) for field in field_types(message))
        rows = [(*key, n) for key, n in counts.items()]
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows))), ["kind", "path", "json_type", "messages"])


def message_fields(messages: DataFrame) -> DataFrame:
    """For a table of `kind` and `message`: how many messages of a kind have a value of each `json_type` at each `path`."""
    counts = messages.select("kind", "message").mapInArrow(_counted, "kind string, path string, json_type string, messages long")
    return counts.groupBy("kind", "path", "json_type").agg(F.sum("messages").alias("messages"))
