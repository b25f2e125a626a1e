"""Token alignment against a plain version that walks through every text."""

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from attendance.llm.alignment import align_tokenizers, byte_alphabet

ODD = [None, "", " ", "a  b", "▁x", "<s> hi </s> <unk> <0x41>", "<|endoftext|>", "日本語 🎉́é", "\tq\n\n  z", "x" * 3000, "ﬁ ½",
       "don't stop", "١٢٣ ⅷ", "   ", "the end of the line", "the end of the line", "word " * 4000]


def _ends(ids, tokens):
    at, found = 0, {}
    for i, token in zip(ids, tokens):
        at += len(token)
        found[at] = i
    return found


def _plain(texts, files):
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    alphabet, rows, counts = byte_alphabet(), [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(alphabet[c] for c in first.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {b" " + text.encode()}:
            rows.append(None)
            continue
        a_ends, b_ends = _ends(a, a_bytes), _ends(b, b_bytes)
        links, groups, low = [], [], 0
        for end in sorted(set(a_ends) & set(b_ends)):
            links.append((a_ends[end], b_ends[end]))
            groups.append("|".join(",".join(str(i) for e, i in sorted(ends.items()) if low < e <= end) for ends in (a_ends, b_ends)))
            low = end
        counts.update(links)
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [
        (0, 0, 0, 0, "", 0, 0) if r is None else
        (*r[:3], len(r[3]), r[4], sum(counts[link] == best[link[1]] for link in r[3]), sum(counts[link] for link in r[3]))
        for r in rows
    ]


def test_alignment_equals_plain_version(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(ODD)], "doc_id long, text string, id string, pairs int")
    found = {
        r["doc_id"]: tuple(r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"))
        for r in align_tokenizers(docs.repartition(3), *files).collect()
    }
    assert found == dict(enumerate(_plain(ODD, files)))
    assert align_tokenizers(docs.limit(0), *files).count() == 0
