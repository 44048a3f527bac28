"""Field paths of JSON objects and the JSON kinds seen at each path.

A path is the dotted chain of member names from the top of an object, with ``[]``
for array elements (``entities.hashtags[].indices[]``). Each object is walked where it
lies and gives one row per path it has, so a task sends on one row per path and set of kinds.
"""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = {str: "string", bool: "boolean", int: "integer", float: "number", type(None): "null", list: "array"}

PATHS = T.ArrayType(T.StructType([T.StructField("path", T.StringType()), T.StructField("kinds", T.ArrayType(T.StringType()))]))


class Members(tuple):
    """The members of a JSON object in order, names that repeat included."""


def object_paths(text: str) -> dict[str, set[str]]:
    """The paths of one object, each with the kinds it has there."""
    found: dict[str, set[str]] = {}
    open_values = [("", json.loads(text, object_pairs_hook=Members))]
    while open_values:
        path, value = open_values.pop()
        if isinstance(value, Members):
            inner = [(f"{path}.{name}" if path else name, v) for name, v in value]
        else:
            inner = [(f"{path}[]", v) for v in value]
        for at, v in inner:
            found.setdefault(at, set()).add(KINDS.get(type(v), "object"))
            if isinstance(v, (Members, list)):
                open_values.append((at, v))
    return found


@F.arrow_udf(PATHS)
def _paths(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("path", pa.string()), ("kinds", pa.list_(pa.string()))]))
    return pa.array([[{"path": p.encode("utf-8", "replace").decode(), "kinds": sorted(k)} for p, k in object_paths(t.as_py()).items()]
                     for t in texts], kind)


def json_paths(objects: DataFrame, text: str) -> DataFrame:
    """path, sorted distinct kinds, and the number of objects (rows) where the path occurs.

    ``objects`` holds the text of one JSON object per row in ``text``.
    """
    seen = objects.select(F.explode(_paths(F.col(text))).alias("seen")).select("seen.*")
    return (seen.groupBy("path", "kinds").agg(F.count("*").alias("n")).groupBy("path")
            .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("kinds")))).alias("kinds"), F.sum("n").alias("objects")))


def merged_schema(objects: DataFrame, value: str = "v") -> str:
    """The schema that covers every object in ``value`` (a variant column), as a DDL-like string.

    Field types that disagree between objects come out as VARIANT. This is the schema
    a JSON reader with inference would give the same records, computed as one
    aggregate instead of a separate inference pass.
    """
    return objects.agg(F.schema_of_variant_agg(F.col(value)).alias("s")).first()["s"]
