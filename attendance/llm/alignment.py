"""How the tokens of two tokenizers line up in the same texts.

Both tokenizers cut a text's bytes. Where tokens of both end at the same byte, the
text is cut into groups, and the two tokens that end there are linked. Whole batches
are handled as Arrow columns: token lists are flattened, byte ends are running sums,
and a hash join on them finds the links.

Of two linked tokens the shorter ends the longer, so there can only be as many linked
pairs of ids as the vocabularies' tokens have bytes: some hundred thousand, however
large the corpus. That bounds the table of pair counts that every task receives.
"""

from __future__ import annotations

import hashlib
import json
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attendance.llm.tables import written

SLICE_BYTES = 1 << 20
PIECE_BITS = 15  # a linked pair is kept as one number: first id, then the second in these bits

# How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Vocabulary:
    """The bytes of each token id, end to end."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.begin = np.cumsum(self.size) - self.size
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The bytes that ``ids`` stand for, in a row."""
        size = self.size[ids]
        ends = np.cumsum(size)
        return self.data[np.repeat(self.begin[ids] - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]


def byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones
    stand for themselves, the others for the code points from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def byte_tokenizer(path: str):
    """Encoder and vocabulary of a byte-level BPE whose ids follow its merges."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    alphabet = byte_alphabet()
    special = {t["content"] for t in found["added_tokens"]}
    ranks = {bytes(alphabet[c] for c in t): i for t, i in found["model"]["vocab"].items() if t not in special}
    tokens = [b""] * (1 + max(found["model"]["vocab"].values()))
    for token, i in ranks.items():
        tokens[i] = token
    encoder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return encoder.encode_ordinary, Vocabulary(tokens)


@lru_cache(maxsize=1)
def piece_tokenizer(path: str):
    """Encoder and vocabulary of a piece model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = [
        bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode()
        for i in range(model.get_piece_size())
    ]
    return lambda text: model.encode(text, num_threads=1), Vocabulary(tokens)


def _lists(found: list[list[int]]) -> pa.ListArray:
    ends = np.cumsum([0] + [len(ids) for ids in found]).astype(np.int32)
    ids = np.fromiter((i for ids in found for i in ids), np.int32, ends[-1])
    return pa.ListArray.from_arrays(ends, ids)


def _ends(tokens: pa.ListArray, vocabulary: Vocabulary) -> np.ndarray:
    """Byte at which each token ends, counted through all texts of the list."""
    return pc.cumulative_sum(pa.array(vocabulary.size[tokens.flatten().to_numpy()])).to_numpy(zero_copy_only=False)


def _digests(a: pa.ListArray, b: pa.ListArray, a_ends, b_ends, shared) -> list[str]:
    """Hash of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
    ids = a.flatten().to_numpy(), b.flatten().to_numpy()
    groups = np.searchsorted(shared, a_ends), np.searchsorted(shared, b_ends)
    # a group's tokens come after those of all groups before it, the first tokenizer's ahead
    of_a = np.arange(len(ids[0])) + np.searchsorted(groups[1], groups[0], "left")
    of_b = np.arange(len(ids[1])) + np.searchsorted(groups[0], groups[1], "right")
    total = len(of_a) + len(of_b)
    mixed, mark = np.zeros(total, np.int32), np.zeros(total, np.int8)
    mixed[of_a], mixed[of_b] = ids
    mark[of_a[np.isin(a_ends, shared)]] = 1
    mark[of_b[np.isin(b_ends, shared)]] = 2
    text = pc.binary_join_element_wise(
        pa.array(mixed).cast(pa.large_string()),
        pa.array([",", "|", ";"], pa.large_string()).take(pa.array(mark)),
        pa.scalar("", pa.large_string()),
    )
    _, offsets, written_out = text.buffers()
    edges = np.frombuffer(offsets, np.int64)[np.asarray(a.offsets) + np.asarray(b.offsets)]
    return [hashlib.sha256(written_out[i : j - 1]).hexdigest() for i, j in zip(edges[:-1], edges[1:])]


def align(texts: list[str], first, second) -> dict[str, list]:
    """Token and link counts, group digests and linked pairs of non-empty texts."""
    encoders, (va, vb) = zip(first, second)
    a, b = (_lists([e(t) for t in with_space]) for e, with_space in zip(encoders, ([" " + t for t in texts], texts)))
    raw = [b" " + t.encode() for t in texts]
    found = {"n_a": np.zeros(len(texts), np.int64), "n_b": np.zeros(len(texts), np.int64),
             "n_links": np.zeros(len(texts), np.int64), "n_groups": np.zeros(len(texts), np.int64),
             "groups_sha256": [""] * len(texts), "pairs": [[]] * len(texts)}
    good = [i for i, t in enumerate(raw)
            if va.spell(a[i].values.to_numpy()).tobytes() == t and vb.spell(b[i].values.to_numpy()).tobytes() == t]
    if not good:
        return found
    a, b = (tokens.take(pa.array(good)) for tokens in (a, b))
    a_ends, b_ends = _ends(a, va), _ends(b, vb)
    # ends are counted through all texts, so that one number names the text and the end
    links = pa.table({"end": a_ends, "text": pc.list_parent_indices(a), "a": a.flatten()}).join(
        pa.table({"end": b_ends, "b": b.flatten()}), "end", join_type="inner", use_threads=False
    ).sort_by("end")
    shared = np.unique(links["end"].to_numpy())
    text = links["text"].to_numpy()
    ends = np.searchsorted(text, np.arange(len(good) + 1))
    pair = (links["a"].to_numpy().astype(np.int32) << PIECE_BITS) | links["b"].to_numpy()
    last = a_ends[np.asarray(a.offsets)[1:] - 1]
    found["n_a"][good] = np.diff(np.asarray(a.offsets))
    found["n_b"][good] = np.diff(np.asarray(b.offsets))
    found["n_links"][good] = np.diff(ends)
    found["n_groups"][good] = np.diff(np.searchsorted(shared, last, "right"), prepend=0)
    for place, i, digest in zip(range(len(good)), good, _digests(a, b, a_ends, b_ends, shared)):
        found["groups_sha256"][i] = digest
        found["pairs"][i] = pair[ends[place] : ends[place + 1]]
    return found


def aligned_texts(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's token, group and link counts, its groups' digest, and ``pairs``, the
    linked ids of both tokenizers. Texts that are null or empty, or that a tokenizer
    does not keep byte for byte, have zeros, '' and no pairs."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = pa.schema([("id", pa.null()), *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")],
                        ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int32()))])

    def encode(batches):
        first, second = byte_tokenizer(byte_file), piece_tokenizer(piece_file)
        for batch in batches:
            texts = batch.column(1)
            sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy()
            for begin, end in _slices(sizes):
                part = texts.slice(begin, end - begin).to_pylist()
                held = [i for i, t in enumerate(part) if t]
                found = align([part[i] for i in held], first, second) if held else {}
                columns = []
                for field in list(schema)[1:]:
                    empty = {"groups_sha256": "", "pairs": []}.get(field.name, 0)
                    values = [empty] * len(part)
                    for place, i in enumerate(held):
                        values[i] = found[field.name][place]
                    columns.append(pa.array(values, field.type))
                ids = batch.column(0).slice(begin, end - begin)
                yield pa.RecordBatch.from_arrays([ids, *columns], schema.names)

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        encode,
        f"id {id_type}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<int>",
    ).withColumnRenamed("id", id_col)


def _slices(sizes: np.ndarray):
    """Ranges of rows with about ``SLICE_BYTES`` bytes of text."""
    upto = np.cumsum(sizes)
    begin = 0
    while begin < len(sizes):
        before = upto[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(upto, before + SLICE_BYTES, "right")))
        yield begin, end
        begin = end


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, n): how many links hold each pair of ids, counted per task first."""

    def count(batches):
        total = pa.table({"pair": pa.array([], pa.int32()), "n": pa.array([], pa.int64())})
        for batch in batches:
            pairs = batch.column(0).flatten()
            new = pa.table({"pair": pairs, "n": pa.array(np.ones(len(pairs), np.int64))})
            total = pa.concat_tables([total, new]).group_by("pair", use_threads=False).aggregate([("n", "sum")])
            total = total.rename_columns({"n_sum": "n"}).select(["pair", "n"])
        yield from total.to_batches()

    return aligned.select("pairs").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align_tokenizers(docs: DataFrame, byte_file: str, piece_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """:func:`aligned_texts` with ``n_best`` and ``count_sum`` in place of the pairs.

    A pair's count is the number of links in all texts that hold it. ``count_sum`` adds
    the counts of a text's links; ``n_best`` counts the links whose pair is the most
    frequent one, ties included, of its second id. An empty table gives no rows."""
    aligned = written(aligned_texts(docs, byte_file, piece_file, id_col, text_col), "aligned")
    counts = pair_counts(aligned).toArrow().sort_by("pair")
    pair, n = counts["pair"].to_numpy(), counts["n"].to_numpy()
    second = pair & ((1 << PIECE_BITS) - 1)
    top = np.zeros(1 << PIECE_BITS, np.int64)
    np.maximum.at(top, second, n)
    table = aligned.sparkSession.sparkContext.broadcast((pair, n, n == top[second]))

    def weigh(batches):
        pair, n, best = table.value
        for batch in batches:
            pairs = batch.column(batch.schema.get_field_index("pairs"))
            place = np.searchsorted(pair, pairs.flatten().to_numpy())
            ends = np.concatenate([[0], np.cumsum(pc.list_value_length(pairs).to_numpy())])
            sums = [np.concatenate([[0], np.cumsum(v[place])])[ends] for v in (best.astype(np.int64), n)]
            rest = batch.drop_columns(["pairs"])
            yield pa.RecordBatch.from_arrays([*rest.columns, *[pa.array(np.diff(s)) for s in sums]],
                                             [*rest.schema.names, "n_best", "count_sum"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aligned.schema if f.name != "pairs")
    return aligned.mapInArrow(weigh, f"{kept}, n_best long, count_sum long")
