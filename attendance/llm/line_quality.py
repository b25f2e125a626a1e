"""Document quality from a conditional random field over its lines.

Every line is good or bad. A line's potential depends on its own features and on
those of the lines around it, and neighbours tend to share their label. Forward and
backward passes give each line's probability of being good; weighted by length, they
make up the quality of the document.

Only whole documents are labelled. Lines of good documents are taken as good; those of
bad ones as bad if a first model without neighbours finds them so, the worst line
always. The field then learns from these.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attendance.llm.words import Texts, blocks

GOOD = 0.7
_MARKS = np.zeros((5, 256))
_MARKS[0, 65:91] = 1  # capitals
_MARKS[1, 48:58] = 1  # digits
_MARKS[2, [ord(c) for c in ".,;:!?"]] = 1
_MARKS[3, [ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]] = 1
_MARKS[4, 65:91] = _MARKS[4, 97:123] = _MARKS[4, 128:] = 1  # letters, in any script
FEATURES = 2 * 9 + 2


def line_features(block: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line that has words, its text's number, and its length."""
    starts, ends, text = block.words()
    if not len(starts):
        return np.zeros((0, FEATURES)), np.zeros(0, np.int64), np.zeros(0)
    line = np.searchsorted(np.flatnonzero(block.data == 10), starts) + text
    first = np.flatnonzero(np.diff(line, prepend=-1))
    count = np.diff(np.append(first, len(line)))

    def share(values, of=count):
        return np.add.reduceat(values.astype(float), first) / np.maximum(of, 1)

    size = ends - starts
    sums = [np.concatenate([[0], np.cumsum(m[block.data])]) for m in _MARKS]
    capital, digit, stop, symbol, letter = (s[ends] - s[starts] for s in sums)
    keys = block.hashes(starts, ends)
    again = np.zeros(len(keys), bool)
    again[1:] = (keys[1:] == keys[:-1]) & (line[1:] == line[:-1])
    letters = np.add.reduceat(letter, first)
    shares = np.stack([
        share(symbol > 0), share(letter + digit == 0), share(stop + symbol > 1), share(capital, letters), share(again),
        share(digit > 0), share(stop > 0), share(size > 20), share(size < 3),
    ])
    rest = np.stack([np.log1p(count) / 5, share(size) / 10])
    return np.concatenate([shares, np.sqrt(shares), rest]).T, text[first], np.add.reduceat(size, first)


def with_neighbours(found: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Each line's features, those of the line before and after in its text, and a one."""
    same = (text[1:] == text[:-1])[:, None]
    before, after = np.zeros_like(found), np.zeros_like(found)
    before[1:], after[:-1] = found[:-1] * same, found[1:] * same
    return np.concatenate([found, before, after, np.ones((len(found), 1))], 1)


def marginals(potential: np.ndarray, text: np.ndarray, switch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each line to be good, and the expected number of each pair of
    neighbouring labels. ``switch`` holds the pairs' weights; all texts go in step, line by line."""
    good = np.zeros(len(text))
    pairs = np.zeros((2, 2))
    if not len(text):
        return good, pairs
    first = np.flatnonzero(np.diff(text, prepend=-1))
    size = np.diff(np.append(first, len(text)))
    order = np.argsort(-size, kind="stable")
    first, size = first[order], size[order]
    going = np.searchsorted(-size, -np.arange(size[0]), "left")  # texts with more lines than that
    own = np.stack([np.zeros(len(text)), np.clip(potential, -30, 30)], 1)
    own = np.exp(own - own.max(1, keepdims=True))
    weight = np.exp(switch)
    forward = np.zeros((len(text), 2))
    state = own[first]
    forward[first] = state = state / state.sum(1, keepdims=True)
    for t in range(1, size[0]):
        at = first[: going[t]] + t
        state = (state[: going[t]] @ weight) * own[at]
        forward[at] = state = state / state.sum(1, keepdims=True)
    backward = np.ones((len(text), 2))
    for t in range(size[0] - 1, 0, -1):
        at = first[: going[t]] + t
        ahead = own[at] * backward[at]
        both = forward[at - 1][:, :, None] * weight * ahead[:, None, :]
        pairs += (both / both.sum((1, 2), keepdims=True)).sum(0)
        ahead = ahead @ weight.T
        backward[at - 1] = ahead / ahead.sum(1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(1), pairs


class LineField:
    """The fitted field, with the curve from a document's share of good lines to its score."""

    def __init__(self, texts: list[str], good: np.ndarray, weight: np.ndarray, steps: int = 200):
        self.centre, self.scale = 0.0, 1.0
        self.weights = np.zeros(3 * FEATURES + 1)
        self.switch = np.zeros((2, 2))
        self.curve = np.array([0.0, 1.0])
        parts = [(b.first, *line_features(b)) for b in blocks(pa.array(texts, pa.string()))]
        if len(set(good)) < 2 or not sum(len(p[1]) for p in parts):
            share = np.average(good, weights=weight) if len(good) else 0.5
            self.curve = np.array([np.log(share + 0.01) - np.log(1.01 - share), 0.0])
            return
        found, size = np.concatenate([p[1] for p in parts]), np.concatenate([p[3] for p in parts])
        text = np.concatenate([p[0] + p[2] for p in parts])
        self.centre, self.scale = found.mean(0), found.std(0) + 0.05
        seen = with_neighbours((found - self.centre) / self.scale, text)
        of_line = weight[text] / np.bincount(text)[text]
        labels = good[text].astype(float)
        alone = self._logistic(seen, labels, of_line)
        worst = np.full(len(texts), np.inf)
        np.minimum.at(worst, text, alone)
        labels = np.where(labels == 1, 1.0, (alone > 0) & (alone > worst[text])).astype(float)
        self._fit(seen, text, labels, weight, steps)
        share = self._shares(marginals(seen @ self.weights, text, self.switch)[0], text, size, len(texts))
        self._calibrate(share, good, weight)

    @staticmethod
    def _logistic(seen, labels, weight):
        """Log-odds of each line under a model without neighbouring labels."""
        w = np.zeros(seen.shape[1])
        for _ in range(15):
            p = 1 / (1 + np.exp(-np.clip(seen @ w, -30, 30)))
            slope = seen.T @ (weight * (p - labels)) + w
            bend = (seen * (weight * p * (1 - p))[:, None]).T @ seen + np.eye(len(w))
            w -= np.clip(np.linalg.solve(bend, slope), -2, 2)
        return seen @ w

    def _fit(self, seen, text, labels, weight, steps):
        """Gradient steps on the likelihood of the lines' labels, with decaying averages."""
        label = labels.astype(int)
        inner = text[1:] == text[:-1]
        observed = np.zeros((2, 2))
        np.add.at(observed, (label[:-1][inner], label[1:][inner]), 1.0)
        params = np.zeros(len(self.weights) + 4)
        mean, square = np.zeros_like(params), np.zeros_like(params)
        for step in range(1, steps + 1):
            good, pairs = marginals(seen @ params[:-4], text, params[-4:].reshape(2, 2))
            slope = np.concatenate([seen.T @ (labels - good), (observed - pairs).ravel()]) / len(text) - 1e-3 * params
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            params += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        self.weights, self.switch = params[:-4], params[-4:].reshape(2, 2)

    @staticmethod
    def _shares(good, text, size, rows):
        """Log-odds of the length-weighted share of good lines; 0 without lines."""
        total = np.bincount(text, size, rows)
        share = np.bincount(text, size * good, rows) / np.maximum(total, 1)
        share = np.clip(share, 1e-3, 1 - 1e-3)
        return np.where(total > 0, np.log(share / (1 - share)), 0.0)

    def _calibrate(self, share, good, weight):
        seen = np.stack([np.ones(len(share)), share])
        for _ in range(30):
            p = 1 / (1 + np.exp(-self.curve @ seen))
            slope = seen @ (weight * (p - good)) + 0.1 * (self.curve - [0, 1])
            bend = (seen * (weight * p * (1 - p))) @ seen.T + 0.1 * np.eye(2)
            self.curve = self.curve - np.clip(np.linalg.solve(bend, slope), -1, 1)

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is good."""
        scores = [np.zeros(0)]
        for block in blocks(column):
            found, text, size = line_features(block)
            seen = with_neighbours((found - self.centre) / self.scale, text)
            share = self._shares(marginals(seen @ self.weights, text, self.switch)[0], text, size, len(block))
            scores.append(1 / (1 + np.exp(-(self.curve[0] + self.curve[1] * share))))
        return np.concatenate(scores)


def quarter(id_col: str) -> Column:
    """0 to 3: the remainder of the id's text's crc32 by 4."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(0)) % 4


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 3000, longest: int = 50_000) -> LineField:
    """Fit the field on labelled documents outside quarter 2.

    About ``sample`` documents of each label are read, chosen by a hash of their id,
    none of more than ``longest`` characters; all of them where there are fewer. Null
    labels, null ids and labels without a document are left out. Without both labels
    the model gives every text the same score."""
    marked = (
        labels.where("doc_id is not null and quality in (0, 1)").where(quarter("doc_id") != 2)
        .groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    )
    sizes = {r["quality"]: r["count"] for r in marked.groupBy("quality").count().collect()}
    share = F.lit(0.0)
    for label, size in sizes.items():
        share = F.when(F.col("quality") == label, min(1.0, sample / size)).otherwise(share)
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    texts = docs.select("doc_id", "text").where(F.length("text") <= longest)
    rows = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")
    weight = rows["quality"].map(lambda label: max(1.0, sizes[label] / sample)).to_numpy(float)
    return LineField(rows["text"].tolist(), rows["quality"].to_numpy(np.int64), weight)


def score_quality(docs: DataFrame, model: LineField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text.

    Returns one row per input row: id, score (0 to 1) and predicted (1 from 0.7 on).
    Null and empty texts, which have no lines, get the score of a text whose lines are
    as likely good as bad; repeated rows keep theirs; other columns are ignored; an
    empty table gives no rows."""
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            found = pa.array(shared.value.scores(batch.column(1)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "score"])

    scored = docs.mapInArrow(score, f"id {docs.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
