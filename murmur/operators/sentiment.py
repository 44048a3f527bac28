"""Lexicon sentiment scoring (VADER-style rules) as a Spark job.

For each text:
  * tokens are its white-space-separated words, outer ASCII punctuation stripped
    unless two or fewer characters would remain, one-character tokens dropped;
  * a token's valence v is the lexicon valence of its lower-cased form, else 0;
  * for v != 0: when some but not all tokens are upper case and this one is, v moves
    0.733 away from 0; then, nearest first, every non-lexicon token one, two or three
    places earlier adds sign(v) * weight * (1, 0.95, 0.9) if it is a booster or
    dampener, or multiplies v by its weight (-0.74) if it is a negator;
  * around the first "but", valences before it are halved and those after it are
    multiplied by 1.5;
  * P = sum(v + 1) over v > 0, N = sum(1 - v) over v < 0, Z = number of zeros; the
    larger of P and N gains 0.292 per "!" (at most four) plus 0.18 per "?" for two or
    three of them, or 0.96 for more;
  * pos, neg and neu are P, N and Z over their total, rounded half up to three places;
    a text without tokens scores 0, 0, 0. Idiom and special-phrase rules are not applied.

Plan: tokens are exploded with their positions and joined to the lexicon and the
shifter table (broadcast by the planner when small), and only the rows that matter (lexicon hits,
shifters, and the first token of each text, which alone carries the row's other columns) are
regrouped by the row key. The rules then run per text with higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur import config as C
from murmur.operators.tokens import explode_tokens

# Python's str.split() white space: ASCII white space, the separators U+001C..U+001F,
# U+0085, U+00A0, U+1680, U+2000..U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE_RUN = ("[\\s\\x1C-\\x1F\\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029"
                  "\\u202F\\u205F\\u3000]+")
OUTER_PUNCTUATION = "^\\p{Punct}+|\\p{Punct}+$"


def scoring_tokens(text: Column) -> Column:
    def strip_if_word(t):
        stripped = F.regexp_replace(t, OUTER_PUNCTUATION, "")
        return F.when(F.length(stripped) <= 2, t).otherwise(stripped)
    words = F.transform(F.split(text, WHITESPACE_RUN), strip_if_word)
    return F.filter(words, lambda t: F.length(t) > 1)


def _is_upper(t: Column) -> Column:
    return (F.upper(t) == t) & (F.lower(t) != t)


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def _emphasis(text: Column) -> Column:
    bangs = F.least(_count_char(text, "!"), F.lit(C.EXCLAMATION_MAX)) * F.lit(C.EXCLAMATION_INCREMENT)
    q = _count_char(text, "?")
    marks = (F.when(q > 3, F.lit(C.QUESTION_LARGE_AMPLIFIER))
             .when(q > 1, q * F.lit(C.QUESTION_INCREMENT)).otherwise(F.lit(0.0)))
    return bangs + marks


def _final_valences(hits: Column, cap_diff: Column, but_at: Column) -> Column:
    scales = F.array(*[F.lit(s) for s in C.SHIFTER_DISTANCE_SCALES])
    lex = F.filter(hits, lambda h: h["valence"].isNotNull())
    shifters = F.filter(hits, lambda h: h["valence"].isNull())

    def shift(h, acc, s):
        return (F.when(s["kind"] == "negator", acc * s["weight"])
                .otherwise(acc + F.signum(acc) * s["weight"] * F.element_at(scales, h["pos"] - s["pos"])))

    def value(h):
        v0 = h["valence"]
        v1 = F.when((v0 != 0) & cap_diff & h["upper"], v0 + F.signum(v0) * F.lit(C.CAPS_INCREMENT)).otherwise(v0)
        near = F.reverse(F.filter(shifters, lambda s: (s["pos"] < h["pos"]) & (s["pos"] >= h["pos"] - 3)))
        v2 = F.when(v1 == 0, v1).otherwise(F.aggregate(near, v1, lambda acc, s: shift(h, acc, s)))
        return (F.when(but_at < 0, v2)
                .when(h["pos"] < but_at, v2 * F.lit(C.BUT_BEFORE_FACTOR))
                .when(h["pos"] > but_at, v2 * F.lit(C.BUT_AFTER_FACTOR))
                .otherwise(v2))

    return F.transform(lex, value)


def score_sentiment(df: DataFrame, text: str, key: list[str], lexicon: DataFrame,
                    shifters: DataFrame, carry: list[str] | None = None,
                    names: tuple[str, str, str] = ("pos", "neg", "neu")) -> DataFrame:
    """``key`` + ``carry`` columns of ``df`` and three scores of ``text`` (NULL when text is NULL).

    ``key`` must identify a row of ``df``.
    """
    carry = [c for c in (carry or []) if c not in key]
    base = df.select(*key, *carry, F.col(text).alias("_text"))
    base = base.select("*", scoring_tokens(F.col("_text")).alias("_toks"))
    base = base.select(
        "*",
        F.size("_toks").alias("_n"),
        F.size(F.filter("_toks", _is_upper)).alias("_n_upper"),
        (F.array_position(F.transform("_toks", F.lower), "but") - 1).alias("_but"),
        _emphasis(F.col("_text")).alias("_amp"),
    )
    per_row = ["_text", "_n", "_n_upper", "_but", "_amp"] + carry
    exploded = explode_tokens(base, key, "_toks", per_row)

    lex = lexicon.select(F.col("word").alias("_lw"), F.col("valence").cast("double").alias("_val"))
    shf = shifters.select(F.col("word").alias("_sw"), F.col("kind").alias("_kind"),
                          F.col("weight").cast("double").alias("_weight"))
    low = F.lower(F.col("token"))
    joined = (exploded.join(lex, low == F.col("_lw"), "left")
                      .join(shf, low == F.col("_sw"), "left"))
    hit = F.col("_val").isNotNull() | F.col("_kind").isNotNull()
    # A booster or dampener that is also in the lexicon has no valence, and as a lexicon word shifts no other.
    valence = F.when(F.col("_val").isNotNull() & F.col("_kind").isin("booster", "dampener"), F.lit(0.0)).otherwise(F.col("_val"))
    useful = joined.where(F.col("row").isNotNull() | hit)
    hit_struct = F.when(hit, F.struct("pos", valence.alias("valence"),
                                      _is_upper(F.col("token")).alias("upper"),
                                      F.col("_kind").alias("kind"), F.col("_weight").alias("weight")))
    grouped = useful.groupBy(*key).agg(
        F.any_value("row", True).alias("_row"), F.array_sort(F.collect_list(hit_struct)).alias("_hits"),
    ).select(*key, *[F.col("_row")[c].alias(c) for c in per_row], "_hits")

    cap_diff = (F.col("_n_upper") > 0) & (F.col("_n_upper") < F.col("_n"))
    vals = _final_valences(F.col("_hits"), cap_diff, F.col("_but"))
    scored = grouped.select("*", vals.alias("_vals"))
    p = F.aggregate("_vals", F.lit(0.0), lambda acc, v: acc + F.when(v > 0, v + 1).otherwise(F.lit(0.0)))
    n = F.aggregate("_vals", F.lit(0.0), lambda acc, v: acc + F.when(v < 0, 1 - v).otherwise(F.lit(0.0)))
    z = F.col("_n") - F.size(F.filter("_vals", lambda v: v != 0))
    scored = scored.select("*", p.alias("_p"), n.alias("_q"), z.cast("double").alias("_z"))
    amp = F.col("_amp")
    pp = F.when(F.col("_p") > F.col("_q"), F.col("_p") + amp).otherwise(F.col("_p"))
    nn = F.when(F.col("_q") > F.col("_p"), F.col("_q") + amp).otherwise(F.col("_q"))
    scored = scored.select("*", pp.alias("_pp"), nn.alias("_nn"))
    total = F.col("_pp") + F.col("_nn") + F.col("_z")

    def share(x: Column) -> Column:
        return (F.when(F.col("_text").isNull(), F.lit(None).cast("double"))
                .when(F.col("_n") == 0, F.lit(0.0))
                .otherwise(F.round(x / total, C.SCORE_DIGITS)))

    return scored.select(*key, *carry, share(F.col("_pp")).alias(names[0]),
                         share(F.col("_nn")).alias(names[1]), share(F.col("_z")).alias(names[2]))
