"""Personal data and secrets, found by weak labelers whose reliability is estimated.

Fixed patterns give spans that always count.  Beyond them, candidates (number groups and
key-like tokens in any format) are voted on by several labelers: format patterns, a gazetteer
of prefixes, cue words before the span, and the mix of characters.  Expectation-maximisation over the votes of the whole corpus estimates how
reliable each labeler is, without any marked data; the resulting probabilities train a
span classifier that decides on every candidate.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone", "secret"]
SPANS = "array<struct<kind:string,start:int,end:int,is_base:boolean>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("is_base", pa.bool_())]))

#: Candidates on which the span classifier is trained at most, chosen by hash over the whole corpus.
TRAINING_SPANS = 20_000
FEATURES = 1 << 12
#: Digits of a phone number.
FEWEST, MOST = 7, 15
CONTEXT = 24

_WORTH_A_LOOK = re.compile("[0-9@]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_CANDIDATES = {
    "phone": re.compile(r"(?<![\w.(+-])[(+]?[0-9][0-9().-]*+(?: [0-9(][0-9().-]*+)*+"),
    "secret": re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}+"),
}
#: Beginnings of issued keys.
_KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "github_pat_", "glpat-", "hf_", "npm_", "sk-", "sk_live_", "xoxb-", "xoxp-")
#: Words before a span that announce it, by kind, and words that announce another kind of number.
_CUES = {
    "phone": re.compile(r"(?:call|cell|fax|mobile|phone|tel|telefon|telefono|téléphone)\W{1,3}$", re.I),
    "secret": re.compile(r"(?:api.?key|auth|bearer|credential|key|passwd|password|pwd|secret|token)\W{1,4}$", re.I),
}
_OTHER_NUMBER = re.compile(r"(?:chapter|figure|isbn|issn|page|section|v|version|vol|year)\W{1,2}$", re.I)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns, by kind and then start; kinds may overlap each other."""
    if not _WORTH_A_LOOK.search(text):
        return []
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            found.append(("email", start, domain.end()))
            free = domain.end()
        at = text.find("@", max(at + 1, free))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.groups())]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m.group())) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m.group())) <= 15]


def _phone_runs(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """A run of number groups or, if it has too many digits for one phone number, every part of it that could be one."""
    if len(_digits(text[start:end])) <= MOST:
        yield start, end
        return
    groups = [(m.start(), m.end(), len(_digits(m.group()))) for m in re.compile("[^ ]+").finditer(text, start, end)]
    for k, (first, _, _) in enumerate(groups):
        size = 0
        for j in range(k, len(groups)):
            size += groups[j][2]
            if size > MOST:
                break
            yield first, groups[j][1]


def _candidates(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, str]]:
    """Spans worth a vote that don't touch those already found, each with the text before it, or before the run it is part of."""
    if not _WORTH_A_LOOK.search(text):
        return
    taken = sorted((start, end) for _, start, end in taken)
    starts = [start for start, _ in taken]
    for kind, pattern in _CANDIDATES.items():
        runs = (m.span() for m in pattern.finditer(text))
        for run, start, end in ((run[0], *part) for run in runs for part in (_phone_runs(text, *run) if kind == "phone" else [run])):
            size = len(_digits(text[start:end]))
            if not (FEWEST <= size <= MOST if kind == "phone" else 0 < size < end - start):
                continue
            near = np.searchsorted(starts, end)
            if not any(e > start for _, e in taken[max(0, near - len(KINDS)):near]):
                yield kind, start, end, text[max(0, run - CONTEXT):run]


def _votes(kind: str, span: str, before: str) -> tuple[int, int, int, int]:
    """Of each labeler, 1 for personal data or a secret, 0 against, -1 for no opinion."""
    if kind == "phone":
        form = 1 if re.fullmatch(r"\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}|00[0-9 -]{8,}", span) else 0
        listed = 1 if span.startswith(("(", "00", "0")) else -1
        mixed = 0 if len(set(_digits(span))) <= 2 or re.fullmatch(r"[0-9]+", span) else -1
    else:
        form = 1 if re.fullmatch(r"[A-Z0-9]{16,}|[0-9a-f]{16,}|[A-Za-z0-9+/_-]{20,}", span) else 0
        listed = 1 if span.startswith(_KEY_PREFIXES) else -1
        changes = sum(a.isdigit() != b.isdigit() for a, b in zip(span, span[1:], strict=False))
        mixed = 1 if changes >= len(span) / 5 else 0
    cue = 1 if _CUES[kind].search(before) else 0 if _OTHER_NUMBER.search(before) else -1
    return form, listed, cue, mixed


def _features(kind: str, span: str, before: str) -> list[int]:
    """Hashed features: the span's character shapes, its length, and the words before it."""
    shape = re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", span)))
    names = [f"{kind} {shape[i:i + 3]}" for i in range(len(shape))] + [f"{kind} size {len(span) // 4}", f"{kind} start {span[:4]}"]
    names += [f"{kind} before {w.lower()}" for w in re.findall(r"\w+|[^\w\s]", before)[-3:]]
    return sorted({zlib.crc32(n.encode()) % FEATURES for n in names})


def _described(texts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in texts:
        rows = []
        for text in frame["text"].fillna(""):
            for kind, start, end, before in _candidates(text, pattern_spans(text)):
                span = text[start:end]
                rows.append((kind, list(_votes(kind, span, before)), _features(kind, span, before), zlib.crc32(f"{before}{span}".encode())))
        yield pd.DataFrame(rows, columns=["kind", "votes", "features", "draw"])


def estimate_reliability(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability of every vote pattern to mean a true span, by expectation-maximisation.

    Each labeler has its own rates of voting for true and for false spans; votes are taken as
    independent given the truth.  The first guess is the majority.
    """
    given = votes >= 0
    truth = np.clip((np.where(given, votes, 0).sum(1) + 0.5) / (given.sum(1) + 1), 0.05, 0.95)
    for _ in range(rounds):
        odds = np.log((counts * truth).sum() + 1) - np.log((counts * (1 - truth)).sum() + 1)
        for j in range(votes.shape[1]):
            use, weight = given[:, j], counts * given[:, j]
            rate = [(weight * w * (votes[:, j] == 1)).sum() + s for w, s in ((truth, 2), (1 - truth, 1))]
            total = [(weight * w).sum() + 3 for w in (truth, 1 - truth)]
            yes, no = rate[0] / total[0], rate[1] / total[1]
            odds = odds + np.where(use, np.where(votes[:, j] == 1, np.log(yes / no), np.log((1 - yes) / (1 - no))), 0.0)
        truth = 1 / (1 + np.exp(-odds))
    return truth


class SpanModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def score(self, features: list[int]) -> float:
        """Above zero for personal data and secrets."""
        return self.bias + self.weights[features].sum()


def train_span_model(docs: DataFrame) -> SpanModel:
    """Estimate labeler reliability over all candidates and train the span classifier on a bounded share of them."""
    found = docs.select("text").mapInPandas(_described, "kind string, votes array<int>, features array<int>, draw long")
    patterns = found.groupBy("kind", "votes").agg(F.count("*").alias("n"), F.min(F.struct("draw", "features"))["features"].alias("f"))
    sample = found.orderBy("draw", "kind", "features").limit(TRAINING_SPANS)
    counted, rows = patterns.toPandas(), sample.toPandas()
    weights, bias = np.zeros(FEATURES), -1.0
    truth = {}
    for kind, part in counted.groupby("kind"):
        chance = estimate_reliability(np.stack(part["votes"].to_numpy()), part["n"].to_numpy(float))
        truth.update({(kind, tuple(v)): c for v, c in zip(part["votes"], chance, strict=True)})
    if len(rows):
        goal = np.array([truth[k, tuple(v)] for k, v in zip(rows["kind"], rows["votes"], strict=True)])
        column = np.concatenate(rows["features"].to_numpy()).astype(np.int64)
        row = np.repeat(np.arange(len(rows)), rows["features"].map(len))
        for step in range(200):
            error = 1 / (1 + np.exp(-(bias + np.bincount(row, weights[column], len(rows))))) - goal
            weights -= 2.0 * (np.bincount(column, error[row], FEATURES) / len(rows) + 1e-5 * weights)
            bias -= 2.0 * error.mean()
    return SpanModel(weights, bias)


def _apart(scored: list[tuple[int, int, int, float]]) -> list[tuple[int, int]]:
    """Of spans with their digits and scores, those that don't overlap and leave out fewest digits, then with the highest scores."""
    scored = sorted(scored, key=lambda s: (s[1], s[0]))
    ends, best = [s[1] for s in scored], [(0, 0.0)]
    for k, (start, _, digits, score) in enumerate(scored):
        before = best[bisect_right(ends, start, 0, k)]
        best.append(max(best[k], (before[0] + digits, before[1] + score)))
    kept, k = [], len(scored)
    while k:
        if best[k] > best[k - 1]:
            start, end = scored[k - 1][:2]
            kept.append((start, end))
            k = bisect_right(ends, start, 0, k - 1)
        else:
            k -= 1
    return kept[::-1]


def _spans(text: str, model: SpanModel) -> list[dict]:
    base = pattern_spans(text)
    spans, taken, accepted = [(*s, True) for s in base], [], {kind: [] for kind in _CANDIDATES}
    for kind, start, end, before in _candidates(text, base):
        score = model.score(_features(kind, text[start:end], before))
        if score > 0:
            accepted[kind].append((start, end, len(_digits(text[start:end])), score))
    for kind, scored in accepted.items():
        for start, end in _apart(scored):
            if not any(s < end and e > start for s, e in taken[-2:]):
                spans.append((kind, start, end, False))
                taken.append((start, end))
    spans.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
    return [dict(zip(("kind", "start", "end", "is_base"), s, strict=True)) for s in spans]


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> Column:
    """A column of all spans of ``text``, by kind as in KINDS and then start.

    Positions are code points from 0, ends exclusive; ``is_base`` marks spans of the fixed
    patterns.  A null or empty text has no spans.  The model is trained on ``docs`` unless given.
    """
    model = model or train_span_model(docs)

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([_spans(t or "", model) for t in texts.to_pylist()], _SPANS_ARROW)

    return spans(F.col("text"))


def redact(docs: DataFrame) -> DataFrame:
    """Replace every span in ``text`` by its kind in angle brackets; overlapping spans take the first one's kind."""
    model = train_span_model(docs)

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            parts, free = [], 0
            for s in sorted(_spans(text or "", model), key=lambda s: (s["start"], -s["end"])):
                if s["start"] >= free:
                    parts += [text[free:s["start"]], f"<{s['kind']}>"]
                free = max(free, s["end"])
            out.append("".join([*parts, text[free:]]) if parts else text)
        return pa.array(out, pa.string())

    return docs.withColumn("text", redacted("text"))
