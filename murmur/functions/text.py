"""Tweet text cleaning and tokenization as column expressions.

The tokenizer applies, in this order: delete every character above U+007F; delete
links; turn each ASCII punctuation character into a space; lower-case; split on runs
of ASCII white space; drop one-character tokens and stop words. Order and repeats are
kept. Every step is a built-in expression, so the whole chain compiles into the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from murmur.config import ASCII_PUNCTUATION, STOP_WORDS, URL_PATTERN

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"
# Space, tab, newline, carriage return, vertical tab and form feed.
ASCII_WHITESPACE_RUN = "[ \\t\\n\\r\\x0B\\f]+"


def strip_non_ascii(text: Column) -> Column:
    """Delete (not replace) every code point above U+007F."""
    return F.regexp_replace(text, "[^\\x00-\\x7F]", "")


def strip_urls(text: Column) -> Column:
    """Delete each leftmost-longest match of the link pattern (case-sensitive)."""
    return F.regexp_replace(text, URL_PATTERN, "")


def punctuation_to_space(text: Column) -> Column:
    """Replace each of the 32 ASCII punctuation characters with one space."""
    return F.translate(text, ASCII_PUNCTUATION, " " * len(ASCII_PUNCTUATION))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character is left as it is."""
    return F.translate(text, UPPER, LOWER)


def split_ascii_whitespace(text: Column) -> Column:
    """Words between runs of ASCII white space, without empty strings."""
    return F.filter(F.split(text, ASCII_WHITESPACE_RUN), lambda w: w != "")


def lower_split(text: Column) -> Column:
    return split_ascii_whitespace(ascii_lower(text))


def drop_stop_words(words: Column, stop_words=STOP_WORDS) -> Column:
    """Remove one-character words and stop words (exact match); order and repeats kept."""
    stop = list(stop_words)
    return F.filter(words, lambda w: (F.length(w) > 1) & ~w.isin(stop))


def tokenize(text: Column, stop_words=STOP_WORDS) -> Column:
    """The full tokenizer; the result may be an empty array."""
    cleaned = punctuation_to_space(strip_urls(strip_non_ascii(text)))
    return drop_stop_words(lower_split(cleaned), stop_words)


def join_tokens(tokens: Column) -> Column:
    return F.array_join(tokens, " ")


# A weekday, a month's short name, and numbers; the weekday need not be the right one.
TWEET_TIME = "^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$"


def tweet_time(created_at: Column) -> Column:
    """The time that a text like ``Mon Mar 02 00:02:48 +0000 2026`` names; NULL if it is no such date."""
    return F.when(created_at.rlike(TWEET_TIME),
                  F.try_to_timestamp(F.substring(created_at, 5, 26), F.lit("MMM dd HH:mm:ss xx yyyy")))
