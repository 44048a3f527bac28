"""Plain-Python versions of the rules, one row at a time, to check the Spark jobs against."""

from __future__ import annotations

import json
import math
import re
import string

import numpy as np

from murmur import config as C

PUNCT = string.punctuation


def decode(value: bytes | None) -> str | None:
    return None if value is None else bytes(value).decode("utf-8", "replace")


def _reject_constant(name):
    raise ValueError(name)


def strict_json(text: str):
    """Parse one strict JSON value (no NaN/Infinity); raises ValueError when invalid."""
    return json.loads(text, parse_constant=_reject_constant)


def classify(value: bytes | None) -> tuple[str, str | None, dict | None]:
    """(class, reason, object) of a message value."""
    if value is None:
        return "rejected", "null_value", None
    text = decode(value)
    try:
        obj = strict_json(text)
    except (ValueError, RecursionError):
        return "rejected", "malformed", None
    if not isinstance(obj, dict):
        return "rejected", "not_object", None
    if "limit" in obj:
        return "control", None, obj
    return "kept", None, obj


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**63 <= v < 2**63 else None


def _str(v):
    return v if isinstance(v, str) else None


def tweet_fields(obj: dict) -> dict:
    rt = obj.get("retweeted_status")
    rt = rt if isinstance(rt, dict) else None
    user = obj.get("user") if isinstance(obj.get("user"), dict) else {}
    return {
        "id": _int(obj.get("id")),
        "text": _str(obj.get("text")),
        "created_at": _str(obj.get("created_at")),
        "favorite_count": _int(obj.get("favorite_count")),
        "lang": _str(obj.get("lang")),
        "user_id": _int(user.get("id")),
        "is_retweet": rt is not None,
        "rt_id": _int(rt.get("id")) if rt else None,
        "rt_retweet_count": _int(rt.get("retweet_count")) if rt else None,
        "rt_favorite_count": _int(rt.get("favorite_count")) if rt else None,
    }


URL_RE = re.compile(r"https?://[!$-_a-z]+")
ASCII_WS_RE = re.compile(r"[ \t\n\r\x0b\x0c]+")


def tokenize(text: str) -> list[str]:
    t = "".join(ch for ch in text if ord(ch) < 128)
    t = URL_RE.sub("", t)
    t = "".join(" " if ch in PUNCT else ch for ch in t)
    t = t.lower()
    words = [w for w in ASCII_WS_RE.split(t) if w]
    stop = set(C.STOP_WORDS)
    return [w for w in words if len(w) > 1 and w not in stop]


def _round3(x: float) -> float:
    from decimal import ROUND_HALF_UP, Decimal
    return float(Decimal(repr(x)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP))


def sentiment(text: str, lexicon: dict[str, float], shifters: dict[str, tuple[str, float]]) -> tuple:
    words = []
    for tok in text.split():
        stripped = tok.strip(PUNCT)
        words.append(tok if len(stripped) <= 2 else stripped)
    words = [w for w in words if len(w) > 1]
    if not words:
        return (0.0, 0.0, 0.0)
    n_upper = sum(1 for w in words if w.isupper())
    cap_diff = 0 < n_upper < len(words)
    lowered = [w.lower() for w in words]
    but = lowered.index("but") if "but" in lowered else -1
    vals = []
    for i, w in enumerate(words):
        shifts = shifters.get(lowered[i], ("", 0.0))[0] in ("booster", "dampener")
        v = 0.0 if shifts else lexicon.get(lowered[i], 0.0)
        if v != 0:
            if cap_diff and w.isupper():
                v += C.CAPS_INCREMENT if v > 0 else -C.CAPS_INCREMENT
            for d in (1, 2, 3):
                j = i - d
                if j < 0 or lowered[j] in lexicon or lowered[j] not in shifters:
                    continue
                kind, weight = shifters[lowered[j]]
                if kind == "negator":
                    v = v * weight
                else:
                    v = v + math.copysign(1.0, v) * weight * C.SHIFTER_DISTANCE_SCALES[d - 1] if v != 0 else v
        if but >= 0:
            if i < but:
                v = v * C.BUT_BEFORE_FACTOR
            elif i > but:
                v = v * C.BUT_AFTER_FACTOR
        vals.append(v)
    p = 0.0
    n = 0.0
    for v in vals:
        p = p + ((v + 1) if v > 0 else 0.0)
    for v in vals:
        n = n + ((1 - v) if v < 0 else 0.0)
    z = float(sum(1 for v in vals if v == 0))
    amp = min(text.count("!"), C.EXCLAMATION_MAX) * C.EXCLAMATION_INCREMENT
    q = text.count("?")
    amp += C.QUESTION_LARGE_AMPLIFIER if q > 3 else (q * C.QUESTION_INCREMENT if q > 1 else 0.0)
    if p > n:
        p = p + amp
    elif n > p:
        n = n + amp
    total = p + n + z
    return (_round3(p / total), _round3(n / total), _round3(z / total))


def doc_vector(tokens: list[str], vectors: dict[str, list[float]], dim: int = C.VECTOR_DIM):
    acc = np.zeros(dim)
    known = 0
    for t in tokens:
        v = vectors.get(t)
        if v is not None:
            acc = acc + np.asarray(v, dtype=float)
            known += 1
    return known, (acc / known if known else acc)


def nearest(point, centers) -> tuple[int, float]:
    d = [float(np.sum((np.asarray(c) - np.asarray(point)) ** 2)) for c in centers]
    j = int(np.argmin(d))
    return j, d[j]


def kmeans_batch(centers, weights, points, decay=C.KMEANS_DECAY):
    centers = np.array(centers, dtype=float)
    weights = np.array(weights, dtype=float)
    k = len(weights)
    counts = np.zeros(k)
    sums = np.zeros_like(centers)
    for p in points:
        j, _ = nearest(p, centers)
        counts[j] += 1
        sums[j] += p
    dw = weights * decay
    nw = dw + counts
    for j in range(k):
        if counts[j]:
            centers[j] = (dw[j] * centers[j] + sums[j]) / nw[j]
    big, small = int(np.argmax(nw)), int(np.argmin(nw))
    if big != small and nw[small] < 1e-8 * nw[big]:
        w = (nw[big] + nw[small]) / 2
        nw[big] = nw[small] = w
        x = centers[big].copy()
        p = 1e-14 * np.maximum(np.abs(x), 1.0)
        centers[big], centers[small] = x + p, x - p
    return centers, nw, counts


def json_kind(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    return "object"


def json_paths(obj: dict, prefix: str = "") -> set[tuple[str, str]]:
    out = set()
    items = obj.items() if isinstance(obj, dict) else []
    for k, v in items:
        path = f"{prefix}.{k}" if prefix else k
        out |= _walk(path, v)
    return out


def _walk(path, v):
    out = {(path, json_kind(v))}
    if isinstance(v, dict):
        for k, x in v.items():
            out |= _walk(f"{path}.{k}", x)
    elif isinstance(v, list):
        for x in v:
            out |= _walk(f"{path}[]", x)
    return out


LINE_WS = " \t\n\r\x0b\x0c"


def classify_line(value: str):
    t = value.strip(LINE_WS)
    if not t:
        return "blank", None
    try:
        obj = strict_json(t)
    except (ValueError, RecursionError):
        return "rejected", None
    if not isinstance(obj, dict):
        return "rejected", None
    if "limit" in obj:
        return "control", obj
    if _int(obj.get("id")) is None:
        return "rejected", obj
    return "tweet", obj
