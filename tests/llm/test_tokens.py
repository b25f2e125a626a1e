"""Token ids word by word against the tokenizer run over whole texts."""

import os
import random

import pyarrow as pa
from tokenizers import Tokenizer

from attendance.llm.tokens import WordTokens, latin_encoder


def test_ids_equal_whole_texts():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(1)
    texts = [None, "", " \t\n ", "Don't we'LL it's 'tis '' 3rd 2024-01", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>", "x" * 3000 + "é" * 500]
    texts += ["é é İstanbul ΣΑΣ Straße 日本語 ǅ  a b \u0085 a\x00b \x1c\x1fa \U0001f600!?"]
    texts += [f"a{chr(c)}b {chr(c)} {chr(c)}{chr(c)}1" for c in range(0x250)]
    texts += ["".join(chr(rng.choice([32, rng.randrange(33, 127), rng.randrange(0xA1, 0x250)])) for _ in range(200)) for _ in range(300)]
    plain = Tokenizer.from_file(file)
    expected = [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    tokens = WordTokens(file)
    for _ in range(2):  # new words first, then remembered ones
        assert [ids.tolist() for ids in tokens.encode(pa.array(texts))] == expected


def test_other_tokenizers_have_no_faster_encoder():
    assert latin_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")) is None
