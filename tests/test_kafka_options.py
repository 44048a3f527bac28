"""Kafka source and sink options (the connector itself is not on the test class path)."""

from __future__ import annotations

import json

import pytest

from murmur.sources import kafka


def test_source_options_from_tail_offsets():
    opts = kafka.source_options("broker:9092", ["tweet_feed"], {"tweet_feed": {0: 11, 3: 5}}, 1000)
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["subscribe"] == "tweet_feed"
    assert json.loads(opts["startingOffsets"]) == {"tweet_feed": {"0": 11, "3": 5}}
    assert opts["maxOffsetsPerTrigger"] == "1000"


def test_source_options_default_to_earliest():
    assert kafka.source_options("b:1", "a,b")["startingOffsets"] == "earliest"


def test_broker_is_required():
    with pytest.raises(ValueError):
        kafka.source_options("", "tweet_feed")
    with pytest.raises(ValueError):
        kafka.sink_options("", "clean")


def test_sink_options_name_the_topic():
    assert kafka.sink_options("b:1", "clean_feed") == {"kafka.bootstrap.servers": "b:1", "topic": "clean_feed"}
