"""JSON rendering: decoded payload values, envelope records and documents with set members."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from murmur.functions.payload import is_single_json_value, trim_json_whitespace


def json_value(text: Column, is_json: Column | None = None) -> Column:
    """The payload as a variant: its JSON value when it is valid JSON, else the string itself."""
    valid = is_single_json_value(text) if is_json is None else is_json
    return (F.when(text.isNull(), F.lit(None).cast("variant"))
            .when(valid, F.try_parse_json(text))
            .otherwise(text.cast("variant")))


def envelope_record(topic: Column, partition: Column, offset: Column, timestamp: Column,
                    key: Column, payload: Column) -> Column:
    """One JSON object with the keys key, offset, partition, timestamp, topic, value in that order.

    The key is its bytes read as UTF-8 (or null), the timestamp is epoch milliseconds
    and the value is the decoded payload (see ``json_value``). Null members are written.
    """
    record = F.struct(
        F.make_valid_utf8(key.cast("string")).alias("key"),
        offset.alias("offset"),
        partition.alias("partition"),
        F.unix_millis(timestamp).alias("timestamp"),
        topic.alias("topic"),
        json_value(payload).alias("value"),
    )
    return F.to_json(record, {"ignoreNullFields": "false"})


def _json_number(x: Column) -> Column:
    return F.coalesce(x.cast("string"), F.lit("null"))


def set_members(text: Column, members: dict[str, Column], present: Column) -> Column:
    """The JSON object ``text`` with ``members`` (numbers) added or replacing existing ones.

    When none of the members exists yet (``present`` is false) the new members are
    appended before the closing brace, so every other member keeps its exact bytes,
    64-bit integers included. Otherwise the object goes through a variant map: the old
    members are removed and the new ones added.
    """
    body = trim_json_whitespace(text)
    empty = body.rlike("^\\{[ \\t\\n\\r]*\\}$")
    parts = []
    for i, (name, value) in enumerate(members.items()):
        parts.append(F.lit(("," if i else "") + f'"{name}":'))
        parts.append(_json_number(value))
    tail = F.concat(*parts, F.lit("}"))
    without_brace = body.substr(F.lit(1), F.length(body) - 1)
    by_append = (F.when(empty, F.concat(F.lit("{"), tail))
                 .otherwise(F.concat(without_brace, F.lit(","), tail)))

    names = list(members)
    as_map = F.try_parse_json(body).try_cast("map<string,variant>")
    kept = F.map_filter(as_map, lambda k, v: ~k.isin(names))
    new = F.create_map(*[x for name, value in members.items()
                         for x in (F.lit(name), value.cast("double").cast("variant"))])
    by_map = F.to_json(F.map_concat(kept, new))
    return (F.when(text.isNull(), F.lit(None).cast("string"))
            .when(present & as_map.isNotNull(), by_map)
            .otherwise(by_append))
