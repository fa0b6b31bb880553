"""Secrets in text: passwords, tokens and keys.

Three rules find the usual forms.  Any other long run of letters and digits is a candidate, and a small convolutional
network over its characters and those around it decides.  The network learns from the findings: those that the
rules made are secrets, the other candidates are not.  Its threshold finds the wanted share of the
secrets held out from learning, and lies halfway down to the next other finding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.tables import table, written

KINDS = ("assign", "access", "hex", "model")
PART = 10_000  # windows that one copy of the network learns from, about
ROUNDS = 4  # of learning, after each of which the copies are averaged
STEPS = 10_000  # in which scores are counted
MIN_RECALL = 0.95
BEFORE, WINDOW = 24, 72  # characters shown before a candidate's start and after its end, and in one window

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{12,}")
_DIGIT = re.compile(r"[0-9]")

_FOUND = "base array<struct<start:int,kind:int,end:int,shown:array<string>>>, others array<struct<start:int,kind:int,end:int,shown:array<string>>>"


def _windows(text: str, start: int, end: int) -> list[str]:
    """What the network sees of a finding: overlapping windows over all of it and over what stands around it."""
    first, last = start - BEFORE, end + BEFORE - WINDOW
    return [" " * -p + text[max(0, p) : p + WINDOW] for p in ([*range(first, last, WINDOW // 2), last] if last > first else [first])]


def _scan(text: str) -> tuple[list[tuple], list[tuple]]:
    """What the rules find, and the candidates that overlap none of it, by start, then kind."""
    shown = lambda m, group=0: _windows(text, m.start(group), m.end(group))
    base = [(m.start(), 0, m.end(), shown(m, 2)) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        base += [(m.start(), 1, m.end(), shown(m)) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    if not _DIGIT.search(text) and not base:
        return [(m.start(), 2, m.end(), shown(m)) for m in _HEX.finditer(text)], []
    base = sorted(base + [(m.start(), 2, m.end(), shown(m)) for m in _HEX.finditer(text)])
    others, at, reached = [], 0, 0
    for m in _CANDIDATE.finditer(text):
        while at < len(base) and base[at][0] < m.end():
            reached, at = max(reached, base[at][2]), at + 1
        if m.start() >= reached and _DIGIT.search(m[0]):
            others.append((m.start(), 3, m.end(), shown(m)))
    return base, others


def _codes(shown: list[str]) -> np.ndarray:
    """Characters as numbers under 128, padded to ``WINDOW``; all that is not ASCII is one."""
    data = "".join(s.ljust(WINDOW)[:WINDOW] for s in shown).encode("ascii", "replace")
    return np.frombuffer(data, np.uint8).reshape(-1, WINDOW) & 127


@dataclass
class SecretNet:
    """One convolution over characters, the largest answer of each filter, and a logistic output."""

    filters: np.ndarray  # (width, character, filter)
    bias: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    threshold: float = 2.0  # no candidate reaches it until the network has learnt

    @classmethod
    def new(cls, width: int = 5, n: int = 24, seed: int = 1) -> SecretNet:
        draw = np.random.default_rng(seed)
        return cls(draw.normal(0, 0.1, (width, 128, n)), np.zeros(n), draw.normal(0, 0.1, n))

    @classmethod
    def of(cls, values: np.ndarray) -> SecretNet:
        """The network with these ``values()``."""
        net = cls.new()
        filters, net.bias, net.weights, offset = np.split(values, np.cumsum([net.filters.size, net.bias.size, net.weights.size]))
        net.filters, net.offset = filters.reshape(net.filters.shape), float(offset[0])
        return net

    def values(self) -> np.ndarray:
        """All that it has learnt but the threshold, in one row."""
        return np.concatenate([self.filters.ravel(), self.bias, self.weights, [self.offset]])

    def _pooled(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        width = len(self.filters)
        answers = sum(self.filters[k][codes[:, k : WINDOW - width + 1 + k]] for k in range(width)) + self.bias
        return np.maximum(answers.max(axis=1), 0), answers.argmax(axis=1)

    def score(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([1 / (1 + np.exp(-self._pooled(codes[i : i + 512])[0] @ self.weights - self.offset)) for i in range(0, len(codes), 512)] or [np.zeros(0)])

    def fit(self, codes: np.ndarray, labels: np.ndarray, seed: int = 1, passes: int = 3, rate: float = 0.5) -> None:
        draw, n = np.random.default_rng(seed), len(self.bias)
        balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-9), 0.5 / max(1 - labels.mean(), 1e-9))
        for _ in range(passes):
            for batch in np.array_split(draw.permutation(len(codes)), max(1, len(codes) // 64)):
                pooled, place = self._pooled(codes[batch])
                error = (1 / (1 + np.exp(-pooled @ self.weights - self.offset)) - labels[batch]) * balance[batch] / len(batch)
                back = error[:, None] * self.weights * (pooled > 0)
                self.weights -= rate * error @ pooled
                self.offset -= rate * error.sum()
                self.bias -= rate * back.sum(axis=0)
                # Only the characters under each filter's largest answer had a part in it.
                for k in range(len(self.filters)):
                    np.subtract.at(self.filters[k], (codes[batch][np.arange(len(batch))[:, None], place + k], np.arange(n)), rate * back)


def _forms(window: str) -> tuple[str, ...]:
    """A window as it is, in capitals, and both without what stands first in it, so that a finding's own form counts too."""
    own = " " * BEFORE + window[BEFORE:]
    return window, window.upper(), own, own.upper()


def _fitted(windows: DataFrame, trial: SecretNet | None = None) -> SecretNet:
    """A network fitted to all ``windows (window, label)``.

    In each round every part of the windows teaches a copy of the network, and the copies are averaged.  Parts and sums are the same
    for any partitioning.  Other findings that ``trial`` takes for secrets are not taught.
    """
    parted = windows.withColumn("part", F.pmod(F.xxhash64("window"), F.lit(windows.count() // PART + 1)))
    net = SecretNet.new()
    for seed in range(ROUNDS):

        def teach(rows: pd.DataFrame) -> pd.DataFrame:
            rows, own = rows.sort_values(["window", "label"]), deepcopy(net)
            codes, labels = _codes([f for w in rows["window"] for f in _forms(w)]), np.repeat(rows["label"].to_numpy(float), 4)
            taught = np.full(len(codes), True) if trial is None else (labels == 1) | (trial.score(codes) < 0.5)
            if taught.any():
                own.fit(codes[taught], labels[taught], seed)
            return pd.DataFrame({"sums": [np.rint(np.append(own.values(), 1) * taught.sum() * 2**24).astype(np.int64).tobytes()]})

        sums = parted.groupBy("part").applyInPandas(teach, "sums binary").rdd.map(lambda r: np.frombuffer(r.sums, np.int64)).treeReduce(np.add)
        if sums[-1]:
            net = SecretNet.of(sums[:-1] / sums[-1])
    return net


def learn_secrets(findings: DataFrame) -> SecretNet:
    """Fit the network to all ``findings (shown, label)`` but a quarter, which sets its threshold.

    Repeated findings count once.  Without findings of both labels on either side it selects nothing.
    """
    findings = findings.withColumn("finding", F.xxhash64("shown")).withColumn("held_out", F.pmod("finding", F.lit(4)) == 0)
    windows = written(findings.select("held_out", "label", F.explode("shown").alias("window")).distinct(), "secret_windows")
    if windows.select("held_out", "label").distinct().count() < 4:
        return SecretNet.new()
    # Some of the other findings are secrets that no rule knows. A network that has not seen them tells, and they are not taught.
    trial = _fitted(windows.where("held_out").select("window", "label"))
    net = _fitted(windows.where("not held_out").select("window", "label"), trial)

    @F.pandas_udf("array<int>")
    def best(findings: pd.Series) -> pd.Series:
        """The best score of each form over all windows of a finding, in steps."""
        scores = lambda shown: net.score(_codes([f for w in shown for f in _forms(w)])).reshape(-1, 4).max(axis=0)
        return pd.Series([(scores(shown) * STEPS).astype(np.int32) for shown in findings], dtype=object)

    scored = findings.where("held_out").select("finding", "label", best("shown").alias("best")).dropDuplicates(["finding", "label"])
    steps = scored.select("label", F.explode("best").alias("step")).groupBy("label", "step").count().orderBy("step").collect()
    missed, least = int(sum(r["count"] for r in steps if r.label == 1) * (1 - MIN_RECALL)), 0
    for r in steps:
        if r.label == 1 and missed >= 0:
            missed, least = missed - r["count"], r.step
    net.threshold = (least + max((r.step for r in steps if r.label == 0 and r.step < least), default=0)) / 2 / STEPS
    return net


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, and ``base`` and ``added``: ``struct(start, kind, end, ...)`` in code points, ``kind`` being a place in ``KINDS``."""

    @F.pandas_udf(_FOUND)
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_scan(t or "") for t in texts], columns=["base", "others"])

    others = [c for c in docs.columns if c != "text"]
    scanned = written(docs.select(F.struct(*others).alias("row"), scan("text").alias("f")).select("row", "f.*"), "secrets")
    of = lambda spans, label: scanned.select(F.explode(spans).alias("s")).select("s.shown", F.lit(label).alias("label"))
    net = learn_secrets(of("base", 1).union(of("others", 0)))

    @F.pandas_udf("array<boolean>")
    def select(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            sizes = batch.map(len).to_numpy()
            windows = [shown for row in batch for shown in row]
            begins = np.cumsum([0, *map(len, windows)])[:-1]
            scores = net.score(_codes([s for shown in windows for s in shown]))
            chosen = np.maximum.reduceat(scores, begins) >= net.threshold if windows else np.zeros(0, bool)
            yield pd.Series(np.split(chosen, np.cumsum(sizes)[:-1]), dtype=object) if len(batch) else pd.Series([], dtype=object)

    chosen = F.arrays_zip("others", select(F.col("others.shown")).alias("chosen"))
    added = F.transform(F.filter(chosen, lambda x: x["chosen"]), lambda x: x["others"])
    return scanned.select("row.*", "base", added.alias("added"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of what each rule finds in every document, a checksum of those spans, and all spans."""
    found = find_secrets(table(spark, source_dir, "documents").select("doc_id", "text"))
    named = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"], s["end"])), ","
    )
    counts = [F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS[:3])]
    return found.select("doc_id", *counts, F.sha2(named(F.col("base")), 256).alias("base_sha256"), named(F.array_sort(F.concat("base", "added"))).alias("spans"))
