"""Judging urls by host and path rules, and by character models for the rest.

Two smoothed variable-order Markov models are counted, one over the urls that
rules allow and one over those they block. A url that no rule fits is judged by
the difference of its log-likelihoods per character, against a threshold
calibrated on urls held back from the counts.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attendance.llm.counting import bucket_counts
from attendance.llm.words import blocks, mix

ORDERS = 6
CELL_BITS = 20
BINS = 2048
WEIGHT = 2.0


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    rest = F.when(url.contains("://"), F.expr("substring(_url, instr(_url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def longest_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; null if none does. A rule
    ``host/path`` fits its host and all subdomains if the path starts with its path."""
    rule = verdict = F.lit(None).cast("string")
    for action, pattern in sorted(rules, key=lambda r: len(r[1])):
        at = pattern.index("/")
        fits = ((host == pattern[:at]) | host.endswith("." + pattern[:at])) & path.startswith(pattern[at:])
        rule = F.when(fits, pattern).otherwise(rule)
        verdict = F.when(fits, action).otherwise(verdict)
    return rule, verdict


def _cells(block) -> tuple[list[np.ndarray], list[np.ndarray], np.ndarray]:
    """For each context length: cells of the context and of it with its next
    character, at every byte; and each byte's url."""
    url = np.repeat(np.arange(len(block)), np.diff(block.offsets))
    place = np.arange(len(block.data)) + (ORDERS * (url + 1))
    padded = np.zeros(len(block.data) + ORDERS * (len(block) + 1), np.uint64)
    padded[place] = block.data.astype(np.uint64) + np.uint64(1)
    context = np.zeros(len(place), np.uint64)
    before, joint = [], []
    for order in range(ORDERS):
        if order:
            context = mix(context + padded[place - order] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(order))
        before.append((mix(context + np.uint64(3)) >> np.uint64(64 - CELL_BITS)).astype(np.int64))
        joint.append((mix(context + padded[place] * np.uint64(0xD1B54A32D192ED03)) >> np.uint64(64 - CELL_BITS)).astype(np.int64))
    return before, joint, url


def _log_likelihood(counts: np.ndarray, before: list[np.ndarray], joint: list[np.ndarray]) -> np.ndarray:
    """Log-probability of each character: every longer context corrects the
    estimate of the shorter one as far as it was seen."""
    p = np.full(len(before[0]), 1 / 256)
    for context, both in zip(before, joint):
        p = (counts[1, both] + WEIGHT * p) / (counts[0, context] + WEIGHT)
    return np.log(np.minimum(p, 1))


class UrlModel:
    """Counts over allowed and blocked urls, and the threshold between them."""

    def __init__(self, urls: DataFrame):
        """``urls``: url, verdict (allow or block). One in five is held back to calibrate."""
        held = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
        size = 1 << CELL_BITS
        self.counts = []
        for verdict in ("allow", "block"):
            counts = bucket_counts(urls.where((F.col("verdict") == verdict) & ~held).select("url"), self._count, 2 * size)
            self.counts.append(counts.reshape(2, size))
        bins = bucket_counts(urls.where(held).select("url", F.col("verdict") == "allow"), self._bin, 2 * BINS)
        blocked, allowed = bins.reshape(2, BINS)
        self.threshold = 0.0
        if blocked.any() and allowed.any():
            missed = np.concatenate([[0], np.cumsum(allowed)]) / allowed.sum()
            passed = 1 - np.concatenate([[0], np.cumsum(blocked)]) / blocked.sum()
            best = np.flatnonzero(missed + passed <= (missed + passed).min() + 1e-12)
            self.threshold = float((np.median(best) - BINS / 2) / (BINS / 16))

    @staticmethod
    def _count(batch):
        for block in blocks(batch.column(0)):
            before, joint, _ = _cells(block)
            yield np.concatenate([*before, *(j + (1 << CELL_BITS) for j in joint)])

    def _bin(self, batch):
        at = np.clip(self.scores(batch.column(0)) * (BINS / 16) + BINS / 2, 0, BINS - 1).astype(np.int64)
        yield at + BINS * batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)

    def scores(self, column: pa.Array) -> np.ndarray:
        """Difference of the log-likelihoods per character; 0 for no characters."""
        found = [np.zeros(0)]
        for block in blocks(column):
            before, joint, url = _cells(block)
            gain = _log_likelihood(self.counts[0], before, joint) - _log_likelihood(self.counts[1], before, joint)
            found.append(np.bincount(url, gain, len(block)) / np.maximum(1, np.diff(block.offsets)))
        return np.concatenate(found)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every url.

    Returns one row per input row: id, host, path, rule (the longest that fits,
    else null), score (log-likelihood difference per character, above 0 likelier
    among allowed urls) and verdict: the rule's, else by the score. ``rules`` are
    pairs of allow or block and ``host/path``. A null url or one without ``://``
    has an empty host and path. If rules leave no allowed or no blocked url to
    learn from, the threshold is 0. Other columns are ignored.
    """
    urls = pages.select(F.col(id_col).alias("_id"), F.col(url_col).alias("_url"))
    host, path = host_and_path(F.col("_url"))
    urls = urls.select("_id", "_url", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    rule, verdict = longest_rule(F.col("host"), F.col("path"), rules)
    ruled = urls.select("_id", "_url", "host", "path", rule.alias("rule"), verdict.alias("ruled"))
    model = UrlModel(ruled.where("ruled is not null").select(F.col("_url").alias("url"), F.col("ruled").alias("verdict")))

    def score(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(model.scores(batch.column(1)), pa.float64())], [*batch.schema.names, "score"]
            )

    kind = urls.schema["_id"].dataType.simpleString()
    scored = ruled.mapInArrow(score, f"_id {kind}, _url string, host string, path string, rule string, ruled string, score double")
    judged = F.coalesce("ruled", F.when(F.col("score") >= model.threshold, "allow").otherwise("block"))
    return scored.select(F.col("_id").alias(id_col), "host", "path", "rule", "score", judged.alias("verdict"))
