"""Token counts of texts under a unigram tokenizer, without making the tokens.

For each word, an Aho-Corasick automaton enumerates the vocabulary entries that
occur in it, and dynamic programming carries the best score and its piece count
to the word's end. Words are counted once and remembered.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendance.llm.words import blocks

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 2_000_000


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """Pieces and scores of a sentencepiece model, by id."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())]


class PieceCounter:
    """Counts the pieces of the best segmentation of a word.

    The score of a segmentation is the sum of its pieces' scores. Ties go to the
    segmentation whose last piece is longest, then likewise before it. A
    character that no entry covers alone may be unknown, at the lowest score
    less ``UNKNOWN_PENALTY``; a run of unknown characters counts one token per
    UTF-8 byte if the vocabulary has byte pieces, else one.
    """

    def __init__(self, vocabulary: list[tuple[str, float]]):
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min((s for _, s in vocabulary), default=0.0) - UNKNOWN_PENALTY
        self.bytes = {f"<0x{i:02X}>" for i in range(256)} <= {p for p, _ in vocabulary}
        self.known: dict[int, int] = {}

    def count(self, word: str) -> int:
        """Number of tokens of one word, which is taken as it stands."""
        best, count, unknown = [0.0], [0], [False]
        matches = iter(self.automaton.iter(word)) if len(self.automaton) else iter(())
        end, found = next(matches, (len(word), None))
        for i, char in enumerate(word):
            top, pieces, last = None, 0, False
            alone = False
            while end == i:
                size, score = found
                alone = alone or size == 1
                total = best[i + 1 - size] + score
                if top is None or total > top:
                    top, pieces, last = total, count[i + 1 - size] + 1, False
                end, found = next(matches, (len(word), None))
            if not alone and (top is None or best[i] + self.unknown > top):
                more = len(char.encode()) if self.bytes else int(not unknown[i])
                top, pieces, last = best[i] + self.unknown, count[i] + more, True
            best.append(top)
            count.append(pieces)
            unknown.append(last)
        return count[-1]

    def count_texts(self, column: pa.Array):
        """Words and tokens of each text."""
        for block in blocks(column):
            starts, ends, text = block.words()
            keys, first, which = np.unique(block.hashes(starts, ends, fold=False), return_index=True, return_inverse=True)
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            raw = block.data.tobytes()
            sizes = np.zeros(len(keys), np.int64)
            for i, key in enumerate(keys.tolist()):
                size = self.known.get(key)
                if size is None:
                    at = first[i]
                    size = self.known[key] = self.count(SPACE + raw[starts[at] : ends[at]].decode())
                sizes[i] = size
            yield np.bincount(text, minlength=len(block)), np.bincount(text, sizes[which], len(block)).astype(np.int64)


@lru_cache(maxsize=2)
def _counter(model_file: str) -> PieceCounter:
    return PieceCounter(read_vocabulary(model_file))


def count_tokens(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count words and tokens of every text.

    Returns one row per input row: id, n_words and n_tokens. Words are split at
    white space and marked at their start, as the vocabulary expects. Null and
    empty texts have 0 of both; nulls, repeats and clashing columns do no harm.
    """

    def count(batches):
        counter = _counter(model_file)
        for batch in batches:
            found = [*counter.count_texts(batch.column(1))]
            columns = [pa.array(np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]), pa.int64()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_words", "n_tokens"])

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counted = docs.mapInArrow(count, f"id {docs.schema['id'].dataType.simpleString()}, n_words long, n_tokens long")
    return counted.withColumnRenamed("id", id_col)
