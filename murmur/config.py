"""Constants shared by the jobs. Every value here is a default that callers may override."""

from __future__ import annotations

# Topic names on the message log.
LIVE_TOPIC = "tweet_feed"
REPLAY_TOPIC = "tweet_feed_replay"

# Stop words removed by the tokenizer, in the order the original word list gives them
# (131 words, including the Twitter-specific "get", "amp", "rt" and "re").
STOP_WORDS = (
    "get", "amp", "rt", "re", "i", "me", "my", "myself", "we", "our", "ours", "ourselves",
    "you", "your", "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she",
    "her", "hers", "herself", "it", "its", "itself", "they", "them", "their", "theirs",
    "themselves", "what", "which", "who", "whom", "this", "that", "these", "those", "am",
    "is", "are", "was", "were", "be", "been", "being", "have", "has", "had", "having", "do",
    "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as",
    "until", "while", "of", "at", "by", "for", "with", "about", "against", "between", "into",
    "through", "during", "before", "after", "above", "below", "to", "from", "up", "down",
    "in", "out", "on", "off", "over", "under", "again", "further", "then", "once", "here",
    "there", "when", "where", "why", "how", "all", "any", "both", "each", "few", "more",
    "most", "other", "some", "such", "no", "nor", "not", "only", "own", "same", "so",
    "than", "too", "very", "s", "t", "can", "will", "just", "don", "should", "now",
)

# Link pattern of the tokenizer: http or https, "://", then one or more characters from
# "!", the range "$" (0x24) to "_" (0x5F), and "a" to "z". Case-sensitive.
URL_PATTERN = r"https?://[!$-_a-z]+"

# The 32 ASCII punctuation characters.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Word vectors and streaming k-means.
VECTOR_DIM = 100
KMEANS_K = 15
KMEANS_DECAY = 0.6
KMEANS_SEED = 3
KMEANS_INIT_WEIGHT = 1.0
# A cluster is split when its weight falls below this fraction of the largest weight.
KMEANS_DYING_RATIO = 1e-8
# Relative offset given to the two halves of a split cluster.
KMEANS_SPLIT_OFFSET = 1e-14
SECONDS_PER_BATCH = 86400

# Lexicon sentiment rules (the VADER scoring rules of Hutto and Gilbert, ICWSM 2014).
CAPS_INCREMENT = 0.733
SHIFTER_DISTANCE_SCALES = (1.0, 0.95, 0.9)
BUT_BEFORE_FACTOR = 0.5
BUT_AFTER_FACTOR = 1.5
EXCLAMATION_INCREMENT = 0.292
EXCLAMATION_MAX = 4
QUESTION_INCREMENT = 0.18
QUESTION_LARGE_AMPLIFIER = 0.96
SCORE_DIGITS = 3

# Number of offsets per partition kept by the tail operator.
TAIL_N = 10
