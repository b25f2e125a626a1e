"""Log-likelihood of whole documents under a gated recurrent language model.

Word counts cover every training document; they grow with the corpus and stay in
Spark. The network predicts a class for each next word, and within the classes
of the most frequent words the word itself. The other words share classes by how
they begin, and take their probability within the class from the counts.

The network is trained where the documents are: every task starts from the same
weights, learns by backpropagation through short windows of its documents, and
the tasks' weights are averaged after each round. Every document takes part in
one of the rounds. Documents follow one another in lanes of equal length, so that
a long one takes no steps of its own.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendance.llm import gru
from attendance.llm.tables import written
from attendance.llm.words import blocks, mix

HEAD, PER_CLASS, TAILS = 2048, 64, 128
HEADS = HEAD // PER_CLASS
START = HEAD + TAILS
WIDTH, STATE = 16, 32
WINDOW = 32
SCORED = 1024
PART = 256  # rows whose scores fit into a core's cache
LEARNT = 128
LISTED = 1 << 17
END = np.uint64(0x0E2D0E2D0E2D0E2D)
LOG10 = np.log(10)


def _chosen(scores: np.ndarray, choice: np.ndarray) -> np.ndarray:
    """Log-softmax of one choice per row. Overwrites ``scores``."""
    picked = scores[np.arange(len(scores)), choice]
    np.exp(scores, out=scores)
    return picked - np.log(scores @ np.ones(scores.shape[1], scores.dtype))


def _missed(scores: np.ndarray, choice: np.ndarray, scale: np.float32) -> np.ndarray:
    """``scale`` times the softmax less 1 at one choice per row. Overwrites ``scores``."""
    np.exp(scores, out=scores)
    scores *= (scale / (scores @ np.ones(scores.shape[1], scores.dtype)))[:, None]
    scores[np.arange(len(scores)), choice] -= scale
    return scores


def _sums(rows: np.ndarray, number: np.ndarray, size: int) -> np.ndarray:
    """Sums of the rows with each number below ``size``."""
    number = number.astype(np.uint16)  # sorted in linear time
    order = np.argsort(number, kind="stable")
    number = number[order]
    first = np.flatnonzero(np.append(True, number[1:] != number[:-1]))
    found = np.zeros((size, rows.shape[1]), rows.dtype)
    found[number[first]] = np.add.reduceat(rows.take(order, 0), first, axis=0)
    return found


def _windows(numbers: np.ndarray, edges: np.ndarray, lanes: int, whole: bool = True):
    """Go through texts side by side, ``WINDOW`` words at a time.

    The texts between ``edges`` follow one another in at most ``lanes`` lanes of
    about the same length; unless they stay ``whole``, a text may go on in the next
    lane, so that no lane is longer than the others. Gives for each window which of its cells hold a word,
    the places of these words, and the word before each cell's, or ``START``.
    """
    before = np.append(START, numbers[:-1])
    before[edges[:-1]] = START
    if whole:
        lane = (edges[:-1] + edges[1:]) * lanes // (2 * edges[-1])
        begin = edges[:-1][np.append(True, lane[1:] != lane[:-1])]
    else:
        begin = np.unique(np.arange(lanes) * edges[-1] // lanes)
    size = np.diff(np.append(begin, edges[-1]))
    order = np.argsort(-size, kind="stable")
    begin, size = begin[order], size[order]
    for t in range(0, int(size[0]), WINDOW):
        live = int(np.searchsorted(-size, -t))
        step = np.arange(t, min(t + WINDOW, int(size[0])))[:, None]
        real = step < size[:live]
        at = np.where(real, begin[:live] + step, begin[:live])
        yield np.flatnonzero(real), at[real], before[at]


class Tokens:
    """Words of a block of texts with an end after each text: their hashes, how
    their words begin, and where each text's tokens lie."""

    def __init__(self, block):
        starts, ends, text = block.words()
        keys = np.append(block.hashes(starts, ends), END)
        self.keys, first, which = np.unique(keys, return_index=True, return_inverse=True)
        begins = np.zeros(len(first), np.uint64)
        word = first < len(starts)
        starts, ends = starts[first[word]], ends[first[word]]
        begins[word] = block.hashes(starts, np.minimum(ends, starts + 2))
        self.tail = (mix(begins + np.uint64(9)) % np.uint64(TAILS)).astype(np.int64)
        counts = np.bincount(text, minlength=len(block))
        self.edges = np.concatenate([[0], np.cumsum(counts + 1)])
        self.which = np.full(self.edges[-1], which[-1])
        self.which[np.arange(len(text)) + text] = which[:-1]


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, tail, n): how often each word, by its hash, and the end occur."""

    def count(batches):
        for batch in batches:
            for block in blocks(batch.column(0), 32 << 20):
                t = Tokens(block)
                n = np.bincount(t.which, minlength=len(t.keys))
                columns = [pa.array(t.keys.view(np.int64)), pa.array(t.tail, pa.int32()), pa.array(n, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["word", "tail", "n"])

    counted = docs.select("text").mapInArrow(count, "word long, tail int, n long")
    return counted.groupBy("word").agg(F.first("tail").alias("tail"), F.sum("n").alias("n"))


class LanguageModel:
    """The network and the counts of the words that tasks know by themselves."""

    def __init__(self, counts: DataFrame):
        total = counts.agg(F.sum("n"), F.count("*")).first()
        self.total, self.distinct = total[0] or 0, total[1]
        # no more than LISTED words can reach this count
        listed = counts.where(F.col("n") * LISTED >= self.total).toPandas().sort_values(["n", "word"], ascending=[False, True])
        self.spread = self.total + 0.5 * (self.distinct + 1)
        head = listed[:HEAD]
        tails = counts.groupBy("tail").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas()
        mass, kinds = (np.bincount(tails["tail"], tails[c], TAILS) for c in ("n", "v"))
        mass -= np.bincount(head["tail"], head["n"], TAILS)
        kinds -= np.bincount(head["tail"], minlength=TAILS)
        self.within = np.log(mass + 0.5 * (kinds + 1))
        self.head = len(head)
        n = listed["n"].to_numpy(float)
        order = np.argsort(listed["word"].to_numpy(np.int64).view(np.uint64))
        self.words = listed["word"].to_numpy(np.int64).view(np.uint64)[order]
        self.place, self.counts = order, n[order]

        random = np.random.default_rng(1)
        bias = np.full(HEAD, -30.0)
        bias[: self.head] = np.log(n[: self.head])
        bias = bias.reshape(HEADS, PER_CLASS)
        classes = np.concatenate([np.exp(bias).sum(1), mass + 0.5 * (kinds + 1)])
        shapes = {"word": (START + 1, WIDTH), "in": (WIDTH, 3 * STATE), "past": (STATE, 3 * STATE)}
        self.weights = {k: (random.standard_normal(s) * s[-2] ** -0.5).astype(np.float32) for k, s in shapes.items() if k != "word"}
        self.weights |= {
            "word": (random.standard_normal(shapes["word"]) * 0.5).astype(np.float32),
            "bias": np.zeros(3 * STATE, np.float32),
            "class": np.zeros((STATE, HEADS + TAILS), np.float32),
            "class_bias": np.log(classes / classes.sum()).astype(np.float32),
            "pick": np.zeros((HEADS, STATE, PER_CLASS), np.float32),
            "pick_bias": (bias - np.log(np.exp(bias).sum(1, keepdims=True))).astype(np.float32),
        }

    def look_up(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """For each distinct word its input number and count; -1 if not listed."""
        at = np.minimum(np.searchsorted(self.words, tokens.keys), max(0, len(self.words) - 1))
        known = self.words[at] == tokens.keys if len(self.words) else np.zeros(len(tokens.keys), bool)
        place = np.where(known, self.place[at] if len(self.words) else 0, HEAD)
        number = np.where(place < self.head, place, HEAD + tokens.tail)
        return number, np.where(known, self.counts[at] if len(self.words) else 0, -1)

    def _gates(self, words: np.ndarray, given: np.ndarray) -> np.ndarray:
        """What inputs add to the gates. A start closes the gates to the state before it."""
        gates = words @ self.weights["in"]
        gates += self.weights["bias"]
        gates[given == START, : 2 * STATE] = -30
        return gates

    def log_likelihood(self, tokens: Tokens, numbers: np.ndarray) -> np.ndarray:
        """Natural log-probability of each token: of the word itself if it is a
        head word, else of its class."""
        w = self.weights
        gates = self._gates(w["word"], np.arange(START + 1))
        found = np.zeros(len(numbers), np.float32)
        state = np.zeros((SCORED, STATE), np.float32)
        for real, at, given in _windows(numbers, tokens.edges, SCORED):
            state = state[: given.shape[1]]
            before = np.empty((*given.shape, STATE), np.float32)
            for t, x in enumerate(given):
                state = gru.step(gates.take(x, 0), state, w["past"])
                before[t] = state
            found[at] = self._says(before.reshape(-1, STATE), real, numbers[at])
        return found

    def _says(self, states: np.ndarray, rows: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Log-probability of a target after each of some rows of ``states``."""
        w = self.weights
        group = np.where(targets < HEAD, targets // PER_CLASS, targets - HEAD + HEADS)
        order = np.argsort(group.astype(np.uint8), kind="stable")
        states, group, place = states.take(rows[order], 0), group[order], targets[order] % PER_CLASS
        said = np.empty(len(order), np.float32)
        for low in range(0, len(order), PART):
            part = slice(low, low + PART)
            scores = states[part] @ w["class"]
            scores += w["class_bias"]
            said[part] = _chosen(scores, group[part])
        cuts = np.searchsorted(group, np.arange(HEADS + 1))
        for c in range(HEADS):
            part = slice(cuts[c], cuts[c + 1])
            if cuts[c] < cuts[c + 1]:
                said[part] += _chosen(states[part] @ w["pick"][c] + w["pick_bias"][c], place[part])
        back = np.empty_like(said)
        back[order] = said
        return back

    def learn(self, tokens: Tokens, adam: gru.Adam, last: int | None = None) -> None:
        """Go through a block of texts once, or up to step number ``last``; the state is
        carried from window to window, gradients are not."""
        numbers = self.look_up(tokens)[0][tokens.which]
        w = self.weights
        state = np.zeros((LEARNT, STATE), np.float32)
        for real, at, given in _windows(numbers, tokens.edges, LEARNT, whole=False):
            words = given.ravel()
            x = w["word"].take(words, 0)
            gates = self._gates(x, words).reshape(*given.shape, -1)
            states, kept = gru.forward(gates, state[: given.shape[1]], w["past"])
            state = states[-1]
            slopes, d_states = self._slopes(states.reshape(-1, STATE), real, numbers[at])
            d_gates, slopes["past"] = gru.backward(d_states.reshape(states.shape), kept, w["past"])
            d_gates = d_gates.reshape(-1, 3 * STATE)
            slopes["in"] = x.T @ d_gates
            slopes["bias"] = np.ones(len(d_gates), np.float32) @ d_gates
            slopes["word"] = _sums(d_gates @ w["in"].T, words, START + 1)
            adam(slopes)
            if adam.count == last:
                return

    def _slopes(self, states: np.ndarray, rows: np.ndarray, targets: np.ndarray):
        """Gradients of the mean loss of a target after each of some rows of ``states``:
        of the output weights, and of the states."""
        w, scale = self.weights, np.float32(1 / len(targets))
        group = np.where(targets < HEAD, targets // PER_CLASS, targets - HEAD + HEADS)
        order = np.argsort(group.astype(np.uint8), kind="stable")
        back, rows = np.zeros_like(states), rows[order]
        states, group, place = states.take(rows, 0), group[order], targets[order] % PER_CLASS
        slopes = {k: np.zeros_like(w[k]) for k in ("class", "class_bias", "pick", "pick_bias")}
        flow = np.empty_like(states)
        for low in range(0, len(order), PART):
            part = slice(low, low + PART)
            scores = states[part] @ w["class"]
            scores += w["class_bias"]
            miss = _missed(scores, group[part], scale)
            slopes["class"] += states[part].T @ miss
            slopes["class_bias"] += np.ones(len(miss), miss.dtype) @ miss
            flow[part] = miss @ w["class"].T
        cuts = np.searchsorted(group, np.arange(HEADS + 1))
        for c in range(HEADS):
            part = slice(cuts[c], cuts[c + 1])
            if cuts[c] < cuts[c + 1]:
                scores = states[part] @ w["pick"][c]
                scores += w["pick_bias"][c]
                miss = _missed(scores, place[part], scale)
                slopes["pick"][c], slopes["pick_bias"][c] = states[part].T @ miss, np.ones(len(miss), miss.dtype) @ miss
                flow[part] += miss @ w["pick"][c].T
        back[rows] = flow
        return slopes, back

    def train(self, docs: DataFrame, rounds: int = 2, updates: int = 200) -> None:
        """Average what all tasks learn from their texts. Each text takes part in one
        round, told by its hash and so whatever the order of rows. Tasks with few
        texts repeat them, for at least ``updates`` steps."""
        names = list(self.weights)
        for turn in range(rounds):
            model = docs.sparkSession.sparkContext.broadcast(self)

            def learn(batches):
                own = pickle_copy(model.value)
                adam, seen = gru.Adam(own.weights, 0.01 / (1 + turn)), 0
                last = None
                for batch in batches:
                    for block in blocks(batch.column(0), 32 << 20):
                        last, seen = Tokens(block), seen + 1
                        own.learn(last, adam)
                while last and adam.count < updates:
                    own.learn(last, adam, updates)
                if seen:
                    flat = np.concatenate([own.weights[k].ravel() for k in names]).astype(np.float64)
                    parts = np.array_split(flat, 8)
                    yield pa.RecordBatch.from_pydict({"piece": pa.array(range(8), pa.int32()), "total": pa.array([p.tobytes() for p in parts]), "n": pa.array([1] * 8, pa.int64())})

            schema = "piece int, total binary, n long"
            part = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn)
            rows = part.mapInArrow(learn, schema).groupBy("piece").applyInPandas(_add, schema).collect()
            if not rows:
                continue
            flat = np.concatenate([np.frombuffer(r.total) / r.n for r in sorted(rows, key=lambda r: r.piece)])
            cuts = np.cumsum([self.weights[k].size for k in names])[:-1]
            self.weights = {k: p.reshape(self.weights[k].shape).astype(np.float32) for k, p in zip(names, np.split(flat, cuts))}


def pickle_copy(model: LanguageModel) -> LanguageModel:
    """A model with weights of its own."""
    own = object.__new__(LanguageModel)
    own.__dict__ = model.__dict__ | {"weights": {k: v.copy() for k, v in model.weights.items()}}
    return own


def _add(pdf: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(t) for t in pdf["total"])
    return pd.DataFrame({"piece": pdf["piece"][:1], "total": [total.tobytes()], "n": [pdf["n"].sum()]})


def score_documents(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log-probability of every whole text, by a model of the training texts.

    Tokens are words, A-Z as a-z, and one end per text. Returns one row per input
    row: id, n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (by smoothed word counts alone) and score (by the network), both as
    base-10 logarithms. Null and empty texts consist of their end. Repeated rows
    are scored each; without training texts all scores are 0; other columns are
    ignored. ``training`` has the texts to learn from in ``text_col``.
    """
    training = training.select(F.col(text_col).alias("text"))
    counts = written(word_counts(training), "word-counts")
    model = LanguageModel(counts)
    if model.total:
        model.train(training)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def score(batches):
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            at = 0
            for block in blocks(batch.column(1), 16 << 20):
                yield _scored(shared.value, Tokens(block), batch.column(0).slice(at, len(block)), row)
                at += len(block)
                row += len(block)

    schema = f"id {docs.schema['id'].dataType.simpleString()}, row long, n_tokens long, n_known long, base double, said double, rest array<long>, times array<int>"
    scored = written(docs.mapInArrow(score, schema), "scored")

    rest = scored.select("row", F.explode(F.arrays_zip("rest", "times")).alias("r")).select("row", F.col("r.rest").alias("word"), F.col("r.times").alias("times"))
    rest = rest.join(counts.select("word", "n"), "word", "left")
    more = rest.groupBy("row").agg(
        F.sum(F.col("times") * F.log(F.coalesce("n", F.lit(0)) + 0.5)).alias("more"), F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("known")
    )
    more_said = F.coalesce("more", F.lit(0.0))
    return scored.join(more, "row", "left").select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        ((F.col("base") + more_said) / LOG10).alias("base_score"),
        ((F.col("said") + more_said) / LOG10).alias("score"),
    )


def _scored(model: LanguageModel, tokens: Tokens, ids: pa.Array, row: int) -> pa.RecordBatch:
    """Sums per text; words that are not listed are left to a join with the counts."""
    rows = len(tokens.edges) - 1
    number, count = model.look_up(tokens)
    text = np.repeat(np.arange(rows), np.diff(tokens.edges))
    own = np.where(count >= 0, np.log(np.maximum(count, 0) + 0.5), 0)
    base = (own - np.log(model.spread))[tokens.which]
    inside = np.where(number < HEAD, 0, own - model.within[tokens.tail])[tokens.which]
    said = model.log_likelihood(tokens, number[tokens.which]) + inside if model.total else base
    open_ = np.flatnonzero(count[tokens.which] < 0)
    pair, times = np.unique(text[open_] * len(tokens.keys) + tokens.which[open_], return_counts=True)
    cuts = pa.array(np.searchsorted(pair, np.arange(rows + 1) * len(tokens.keys)), pa.int32())
    columns = {
        "id": ids,
        "row": pa.array(row + np.arange(rows)),
        "n_tokens": pa.array(np.diff(tokens.edges)),
        "n_known": pa.array(np.bincount(text, (count >= 0)[tokens.which], rows).astype(np.int64)),
        "base": pa.array(np.bincount(text, base, rows)),
        "said": pa.array(np.bincount(text, said, rows)),
        "rest": pa.ListArray.from_arrays(cuts, pa.array(tokens.keys.view(np.int64)[pair % len(tokens.keys)])),
        "times": pa.ListArray.from_arrays(cuts, pa.array(times, pa.int32())),
    }
    return pa.RecordBatch.from_pydict(columns)
