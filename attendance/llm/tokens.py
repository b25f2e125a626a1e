"""Token ids of whole text columns, from a tokenizer that never joins words."""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex

from attendance.llm.alignment import byte_alphabet
from attendance.llm.words import blocks

CACHED_WORDS = 1_000_000
WORD_END = "\0"  # follows each piece of a word, where the vocabulary marks the end of a word
LATIN = regex.compile(r"[!-~\u00A1-\u024F]+")  # characters that every library splits and lower-cases alike


def latin_encoder(tokenizer_file: str) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]] | None:
    """A faster encoder for words of ``LATIN`` characters, which gives all ids in a row
    and how many each word has. None if the file's tokenizer is no byte-level BPE with
    word ends, lower case and ids in the order of its merges."""
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as file:
        found = json.load(file)
    model, suffix = found["model"], found["model"].get("end_of_word_suffix")
    normal = [n["type"] for n in (found["normalizer"] or {}).get("normalizers", [])]
    steps = (found["pre_tokenizer"] or {}).get("pretokenizers", [])
    if model["type"] != "BPE" or not suffix or normal != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
        return None
    vocabulary = model["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    alphabet = byte_alphabet()
    special = {t["content"] for t in found["added_tokens"]}
    ranks, closes = {}, np.zeros(max(vocabulary.values()) + 1, bool)
    for token, i in vocabulary.items():
        if token not in special:
            last = closes[i] = token.endswith(suffix)
            ranks[bytes(alphabet[c] for c in token.removesuffix(suffix)) + WORD_END.encode() * last] = i
    bpe = tiktoken.Encoding("words", pat_str=r"[^\x00]+\x00", mergeable_ranks=ranks, special_tokens={})
    split = regex.compile(steps[0]["pattern"]["Regex"])

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        marked = split.sub(r"\g<0>" + WORD_END, "\n".join(words).lower())
        ids = bpe.encode_to_numpy(marked.replace("\n", ""), disallowed_special=())
        pieces = np.cumsum([w.count(WORD_END) for w in marked.split("\n")])
        return ids, np.diff(np.flatnonzero(closes[ids])[pieces - 1] + 1, prepend=0)

    return encode


@lru_cache(maxsize=2)
def word_tokens(tokenizer_file: str) -> WordTokens:
    """One encoder, with its memory of words, per Python worker."""
    return WordTokens(tokenizer_file)


class WordTokens:
    """Encodes texts word by word and remembers each word's ids.

    Right for tokenizers that drop white space and split there, so that a text's
    ids are those of its words in a row.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.latin = latin_encoder(tokenizer_file)
        self._reset()

    def _reset(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.begin = [0]

    def _learn(self, words: list[str], keys: list[int]) -> None:
        """Remember the ids of new words; the library encodes those that the faster
        encoder is not made for."""
        everything = "\n".join(words)
        special = [s for s in self.special if s in everything]
        fast = [bool(self.latin and LATIN.fullmatch(w)) and not any(s in w for s in special) for w in words]
        plain = [w for w, f in zip(words, fast) if f]
        if plain:
            self._remember([k for k, f in zip(keys, fast) if f], *self.latin(plain))
        if len(plain) < len(words):
            found = self.tokenizer.encode_batch([w for w, f in zip(words, fast) if not f], add_special_tokens=False)
            ids = np.fromiter((i for e in found for i in e.ids), np.uint32)
            self._remember([k for k, f in zip(keys, fast) if not f], ids, np.array([len(e.ids) for e in found]))

    def _remember(self, keys: list[int], ids: np.ndarray, sizes: np.ndarray) -> None:
        at = self.begin[-1]
        while at + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[at : at + len(ids)] = ids
        self.known.update(zip(keys, range(len(self.begin) - 1, len(self.begin) - 1 + len(keys))))
        self.begin.extend((at + np.cumsum(sizes)).tolist())

    def encode(self, column: pa.Array):
        """Yield each text's ids in row order; null and empty texts have none."""
        for block in blocks(column):
            starts, ends, text = block.words()
            keys, first, which = np.unique(block.hashes(starts, ends, fold=False), return_index=True, return_inverse=True)
            if len(self.known) > CACHED_WORDS:
                self._reset()
            listed = keys.tolist()
            new = [i for i, k in enumerate(listed) if k not in self.known]
            if new:
                raw = block.data.tobytes()
                self._learn([raw[starts[first[i]] : ends[first[i]]].decode() for i in new], [listed[i] for i in new])
            place = np.fromiter((self.known[k] for k in listed), np.int64, len(listed))
            begin = np.array(self.begin, np.int64)
            size = (begin[place + 1] - begin[place])[which]
            begin = begin[place][which]
            upto = np.concatenate([[0], np.cumsum(size)])
            ids = self.ids[np.repeat(begin - upto[:-1], size) + np.arange(upto[-1])]
            edges = upto[np.searchsorted(text, np.arange(len(block) + 1))]
            for i in range(len(block)):
                yield ids[edges[i] : edges[i + 1]]
