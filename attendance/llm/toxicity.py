"""Toxicity scores from a bidirectional gated recurrent network.

A word is read by its own embedding and by that of its most telling character
run, so that spellings never seen still count. Two recurrent layers, one in each
direction, read windows of words that overlap by half; attention pools each
window, and the most toxic window decides about the text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from attendance.llm import gru
from attendance.llm.words import Texts, blocks, mix

CELLS = 1 << 15
RUN = 5
WINDOW = 48
WIDTH = 6
STATE = 8
PRIOR = 5.0


class Words:
    """Cells of the words of a block of texts: one for each word, and the cells of
    all character runs in it."""

    def __init__(self, block: Texts):
        self.rows = len(block)
        starts, ends, self.text = block.words()
        keys, first, self.which = np.unique(block.hashes(starts, ends), return_index=True, return_inverse=True)
        self.cell = (keys >> np.uint64(49)).astype(np.int64)
        starts, size = starts[first], (ends - starts)[first]
        runs = np.maximum(1, size - RUN + 1)
        self.begin = np.concatenate([[0], np.cumsum(runs)])
        at = np.repeat(starts - self.begin[:-1], runs) + np.arange(self.begin[-1])
        hashes = block.hashes(at, at + np.repeat(np.minimum(size, RUN), runs)) if len(at) else np.zeros(0, np.uint64)
        self.runs = (mix(hashes + np.uint64(1)) >> np.uint64(49)).astype(np.int64)

    def telling(self, odds: np.ndarray) -> np.ndarray:
        """The cell of each word's run with the largest odds."""
        if not len(self.runs):
            return np.zeros(0, np.int64)
        rank = ((odds[self.runs] + 20) * (1 << 20)).astype(np.int64) * CELLS + self.runs
        return np.maximum.reduceat(rank, self.begin[:-1]) % CELLS


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first word and length of every window over texts of so many words.
    They overlap by half and cover all words; a text without words has none."""
    half = WINDOW // 2
    number = np.where(counts > 0, np.maximum(0, -(-(counts - WINDOW) // half)) + 1, 0)
    text = np.repeat(np.arange(len(counts)), number)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    begin = np.concatenate([[0], np.cumsum(counts)])[text] + nth * half
    return text, begin, np.minimum(WINDOW, counts[text] - nth * half)


class ToxicityModel:
    """The network, and the curve from window scores to probabilities."""

    def __init__(self, texts: list[str], toxic: np.ndarray, weight: np.ndarray, updates: int = 400, seed: int = 3):
        """Learn from texts marked 0 or 1. ``weight``: how many texts each stands for.
        Texts are gone through at least 6 times and for at least ``updates`` steps."""
        random = np.random.default_rng(seed)
        self.odds = [np.zeros(CELLS, np.float32), np.zeros(CELLS, np.float32)]
        found, counts = [], []
        for block in blocks(pa.array(texts, pa.string())):
            words = Words(block)
            found.append(words)
            counts.append(np.bincount(words.text, minlength=len(block)))
        counts = np.concatenate([np.zeros(0, np.int64), *counts])
        self._count_odds(found, toxic)
        both = [np.stack([w.cell[w.which], w.telling(self.odds[1])[w.which]]) for w in found]
        cells = np.concatenate([np.zeros((2, 0), np.int64), *both], axis=1)

        def normal(*shape, scale):
            return (random.standard_normal(shape) * scale).astype(np.float32)

        self.weights = {"word": normal(CELLS, WIDTH, scale=0.05), "run": normal(CELLS, WIDTH, scale=0.05), "out": np.zeros(1, np.float32)}
        for way in "fb":
            self.weights |= {
                f"in_{way}": normal(2 * WIDTH + 2, 3 * STATE, scale=0.3),
                f"bias_{way}": np.zeros(3 * STATE, np.float32),
                f"past_{way}": normal(STATE, 3 * STATE, scale=0.3),
                f"look_{way}": normal(STATE, scale=0.3),
                f"say_{way}": normal(STATE, scale=0.3),
            }
        text, begin, size = windows(counts)
        self.curve = np.array([0.0, 0.0, -20.0])
        if len(text) and 0 < toxic.sum() < len(toxic):
            self._train(cells, text, begin, size, toxic, updates, random)
            self._calibrate(self._most(self._of_cells(cells, begin, size), text, len(texts)), toxic, weight)

    def _count_odds(self, found: list[Words], toxic: np.ndarray) -> None:
        """How much likelier a toxic text holds each cell than texts do overall."""
        seen = np.zeros((2, 2, CELLS))
        at = 0
        for words in found:
            edges = np.searchsorted(words.text, np.arange(words.rows + 1))
            for i in range(words.rows):
                own = np.unique(words.which[edges[i] : edges[i + 1]])
                runs = np.concatenate([np.zeros(0, np.int64), *(words.runs[words.begin[w] : words.begin[w + 1]] for w in own)])
                mark = int(toxic[at + i])
                seen[0, mark, np.unique(words.cell[own])] += 1
                seen[1, mark, np.unique(runs)] += 1
            at += words.rows
        share = toxic.mean() if len(toxic) else 0.5
        self.odds = [np.log((s[1] + PRIOR) / (s.sum(0) * share + PRIOR)).astype(np.float32) for s in seen]

    def _inputs(self, word: np.ndarray, run: np.ndarray) -> np.ndarray:
        w = self.weights
        return np.concatenate([w["word"][word], w["run"][run], self.odds[0][word][..., None], self.odds[1][run][..., None]], -1)

    def _train(self, cells, text, begin, size, toxic, updates, random) -> None:
        adam = gru.Adam(self.weights, 0.01)
        reach = np.concatenate([[0], np.cumsum(np.maximum(0, self.odds[0][cells[0]]) + np.maximum(0, self.odds[1][cells[1]]))])
        score = reach[begin + size] - reach[begin]
        for epoch in range(max(6, -(-updates * 64 // len(np.unique(text))))):
            if epoch < 6 and epoch and epoch % 2 == 0:
                score = self._of_cells(cells, begin, size)
            order = np.lexsort((score, text))
            best = order[np.append(text[order][1:] != text[order][:-1], True)]
            random.shuffle(best)
            for i in range(0, len(best), 64):
                some = best[i : i + 64]
                self._learn(adam, cells, begin[some], size[some], toxic[text[some]])

    def _learn(self, adam, cells, begin, size, toxic) -> None:
        """One gradient step on the logistic loss of some windows."""
        w = self.weights
        steps = np.arange(WINDOW)[:, None]
        real = steps < size
        at = np.minimum(begin + steps, cells.shape[1] - 1)
        word, run = cells[0][at], cells[1][at]
        x = self._inputs(word, run)
        states, kept = {}, {}
        for way in "fb":
            gates = x @ w[f"in_{way}"] + w[f"bias_{way}"]
            gates[..., :STATE] = np.where(real[..., None], gates[..., :STATE], 30)
            gates = gates if way == "f" else gates[::-1]
            states[way], kept[way] = gru.forward(gates, np.zeros((len(size), STATE), np.float32), w[f"past_{way}"])
        ahead = {"f": states["f"], "b": states["b"][::-1]}
        look = np.where(real, sum(ahead[d] @ w[f"look_{d}"] for d in "fb"), -1e9)
        share = np.exp(look - look.max(0))
        share /= share.sum(0)
        say = sum(ahead[d] @ w[f"say_{d}"] for d in "fb")
        logit = (share * say).sum(0) + w["out"][0]
        slope = ((gru.sigmoid(logit) - toxic) / len(size)).astype(np.float32)
        d_say = share * slope
        d_look = share * (say - (share * say).sum(0)) * slope
        slopes = {"out": np.array([slope.sum()], np.float32)}
        d_x = np.zeros_like(x)
        for way in "fb":
            slopes[f"say_{way}"] = np.einsum("tb,tbs->s", d_say, ahead[way])
            slopes[f"look_{way}"] = np.einsum("tb,tbs->s", d_look, ahead[way])
            d_states = d_say[..., None] * w[f"say_{way}"] + d_look[..., None] * w[f"look_{way}"]
            d_gates, slopes[f"past_{way}"] = gru.backward(d_states if way == "f" else d_states[::-1], kept[way], w[f"past_{way}"])
            d_gates = (d_gates if way == "f" else d_gates[::-1]) * real[..., None]
            slopes[f"in_{way}"] = np.tensordot(x, d_gates, ((0, 1), (0, 1)))
            slopes[f"bias_{way}"] = d_gates.sum((0, 1))
            d_x += d_gates @ w[f"in_{way}"].T
        for name, cell, part in (("word", word, d_x[..., :WIDTH]), ("run", run, d_x[..., WIDTH : 2 * WIDTH])):
            np.add.at(w[name], cell.ravel(), -0.5 * part.reshape(-1, WIDTH))
        adam(slopes)

    def _gates(self, word: np.ndarray, run: np.ndarray) -> dict[str, np.ndarray]:
        """What each word adds to the gates of both layers; a last row for no word."""
        x = self._inputs(word, run)
        found = {}
        for way in "fb":
            gates = x @ self.weights[f"in_{way}"] + self.weights[f"bias_{way}"]
            found[way] = np.concatenate([gates, [[30] * STATE + [0] * (2 * STATE)]]).astype(np.float32)
        return found

    def _windows(self, gates: dict[str, np.ndarray], begin, size, which=None) -> np.ndarray:
        """The score of each window of words; ``which`` names each word's gates."""
        score = np.zeros(len(begin), np.float32)
        none = len(gates["f"]) - 1
        for low in range(0, len(begin), 4096):
            first, length = begin[low : low + 4096], size[low : low + 4096]
            look, say = (np.zeros((WINDOW, len(first)), np.float32) for _ in range(2))
            for way in "fb":
                state = np.zeros((len(first), STATE), np.float32)
                heads = np.stack([self.weights[f"look_{way}"], self.weights[f"say_{way}"]], 1)
                for t in range(WINDOW) if way == "f" else range(WINDOW - 1, -1, -1):
                    real = t < length
                    at = np.where(real, first + t, 0)
                    at = np.where(real, at if which is None else which[at], none)
                    state = gru.step(gates[way][at], state, self.weights[f"past_{way}"])
                    both = state @ heads
                    look[t] += both[:, 0]
                    say[t] += both[:, 1]
            look[np.arange(WINDOW)[:, None] >= length] = -1e9
            share = np.exp(look - look.max(0))
            score[low : low + 4096] = (share * say).sum(0) / share.sum(0) + self.weights["out"][0]
        return score

    @staticmethod
    def _most(score, text, rows) -> np.ndarray:
        """Per text: its highest window score, and the log of its windows."""
        top = np.full(rows, -20.0)
        np.maximum.at(top, text, score)
        return np.stack([top, np.log1p(np.bincount(text, minlength=rows)), np.ones(rows)])

    def _of_cells(self, cells, begin, size) -> np.ndarray:
        """Scores of windows in the order of their words, a part at a time."""
        found = []
        for low in range(0, len(begin), 4096):
            first, length = begin[low : low + 4096], size[low : low + 4096]
            word, run = cells[:, first[0] : int((first + length).max())]
            found.append(self._windows(self._gates(word, run), first - first[0], length))
        return np.concatenate(found)

    def _calibrate(self, seen: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> None:
        """Logistic regression of the labels on the highest score and text length."""
        curve = np.array([1.0, 0.0, 0.0])
        for _ in range(30):
            p = gru.sigmoid(curve @ seen)
            slope = seen @ (weight * (p - toxic)) + 0.1 * (curve - [1, 0, 0])
            bend = (seen * (weight * p * (1 - p))) @ seen.T + 0.1 * np.eye(3)
            curve = curve - np.clip(np.linalg.solve(bend, slope), -1, 1)
        self.curve = curve

    def scores(self, column: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        found = [np.zeros(0)]
        for block in blocks(column):
            words = Words(block)
            text, begin, size = windows(np.bincount(words.text, minlength=len(block)))
            gates = self._gates(words.cell, words.telling(self.odds[1]))
            seen = self._most(self._windows(gates, begin, size, words.which), text, len(block))
            found.append(gru.sigmoid(self.curve @ seen))
        return np.concatenate(found)


def fold(id_col: str):
    """Fold 0 to 4 of an id: the remainder of its text's crc32 by 5."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(0)) % 5


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 3000, longest: int = 100_000) -> ToxicityModel:
    """Fit the network on labelled documents outside fold 0.

    About ``sample`` documents of each label are read, chosen by a hash of their
    id, none of more than ``longest`` characters; all of them where there are
    fewer. Null labels, null ids and labels without a document are left out.
    Without both labels the model gives every text a score near 0.
    """
    marked = labels.where("doc_id is not null and toxic in (0, 1)").where(fold("doc_id") != 0).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in marked.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for label, size in sizes.items():
        share = F.when(F.col("toxic") == label, min(1.0, sample / size)).otherwise(share)
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    texts = docs.select("doc_id", "text").where(F.length("text") <= longest)
    rows = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).select("doc_id", "text", "toxic").toPandas().sort_values("doc_id")
    weight = rows["toxic"].map(lambda x: max(1.0, sizes[x] / sample)).to_numpy(float)
    return ToxicityModel(rows["text"].tolist(), rows["toxic"].to_numpy(np.int64), weight)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text.

    Returns one row per input row: id, score (0 to 1) and predicted (1 from 0.5
    on). Null and empty texts get the score of a text without toxic words;
    repeated rows keep theirs; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            found = pa.array(shared.value.scores(batch.column(1)), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), found], ["id", "score"])

    scored = docs.mapInArrow(score, f"id {docs.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without those whose text scores 0.5 or more; same columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.scores(pa.array(texts, pa.string(), from_pandas=True)))

    return docs.where(score("text") < 0.5)
