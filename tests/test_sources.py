"""Line files and merged JSON schemas."""

from __future__ import annotations

from pyspark.sql import functions as F

from murmur.operators.json_paths import merged_schema
from murmur.sources.lines import read_lines


def test_read_lines_keeps_every_line(spark, scratch):
    # Made-up capture lines for the test, including a blank and a cut-off one.
    lines = ['{"id":1,"text":"a"}', "", '{"limit":{"track":2}}', '{"id":2,"te']
    with open(f"{scratch}/capture.jsonl", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    got = [r["value"] for r in read_lines(spark, scratch).collect()]
    assert sorted(got) == sorted(lines)


def test_merged_schema_covers_all_objects(spark):
    df = spark.createDataFrame([('{"a":1,"b":"x"}',), ('{"a":"y","c":true}',)], "s string")
    schema = merged_schema(df.select(F.try_parse_json("s").alias("v")))
    assert schema.startswith("OBJECT<")
    assert "a: VARIANT" in schema and "b: STRING" in schema and "c: BOOLEAN" in schema
