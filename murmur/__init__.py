"""murmur: tweet-stream analytics on Spark DataFrames and Structured Streaming.

The package ingests raw message-log records (topic, partition, offset, timestamp,
key, value), separates tweets from control notices and unusable payloads, parses
tweets with a declared schema, tokenizes and vectorizes their text, clusters them
with streaming k-means, scores sentiment with a lexicon and shifter rules, and
answers engagement questions over tweet versions (latest snapshot per tweet,
most retweeted, most favourited).

Layout:
  functions/  Column -> Column expressions (payload decoding, JSON, text).
  operators/  DataFrame -> DataFrame building blocks.
  sources/    readers for the message log, capture files and lookup tables.
  plans/      batch jobs over whole tables, one function per answer.
  streaming/  Structured Streaming jobs with checkpointed, idempotent sinks.
"""

__version__ = "0.1.0"
