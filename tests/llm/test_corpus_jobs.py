"""Each corpus job against a plain version of itself, on small odd tables."""

import os
import random
import re
import zlib

import numpy as np
import pytest

from attendance.llm.edit_prints import fingerprint_edits, near_edits, with_tail_of_next
from attendance.llm.graph import components
from attendance.llm.language_model import score_documents
from attendance.llm.mixing import cycling_weights, mix_sources, mixed_documents, targets
from attendance.llm.neighbours import nearest
from attendance.llm.ngram_jaccard import drop_near_duplicates, near_duplicates
from attendance.llm.packing import cutting_stock, pack
from attendance.llm.token_counts import SPACE, PieceCounter, count_tokens, read_vocabulary
from attendance.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from attendance.llm.url_filter import judge_urls

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, n_chars bigint, id string, key string, row string"


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, edits, short and long texts, nulls and repeated rows."""
    rng = random.Random(4)
    lexicon = [f"w{i}" for i in range(400)] + ["é", "Ünt", "日本語"]
    texts = [" ".join(rng.choices(lexicon, k=rng.choice([3, 8, 40, 120, 300]))) for _ in range(60)]
    for text in texts[:25]:
        changed = text.split()
        changed[rng.randrange(len(changed))] = "Changed"
        texts += [text, " ".join(changed), "\n".join([text, "one line that many of the documents share", texts[3]])]
    texts += [None, "", " \t\n", "one", "ONE", "a b c d", "a b c d e", "x" * 5000, " ".join(lexicon * 40)]
    found = [(i, t, None if i % 9 == 0 else f"s{i % 4}", len(t or ""), "a", "b", "c") for i, t in enumerate(texts)]
    return found + found[5:8]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_near_duplicates_equal_all_pairs(spark, docs, rows):
    sets = []
    for row in rows:
        w = words(row[1])
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {}
    for row, g in zip(rows, group):
        low[g] = min(low.get(g, row[0]), row[0])
    want = sorted((row[0], len(s), low[g]) for row, s, g in zip(rows, sets, group))
    found = near_duplicates(docs)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found.collect()) == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, n, c in want if i == c}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == dict.fromkeys(range(41), 0) | {80: 80, 90: 80}


def test_mix_meets_its_targets(docs, rows):
    goal = targets({"a": 100, "b": 10, None: 50}, {"a": 1, "b": 8, None: 1})
    assert goal == pytest.approx({"b": 30, "a": 65, None: 65})
    assert cycling_weights(["b", None, "a"]) == {"a": 1, "b": 2, None: 3}
    found = mix_sources(docs).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 3 * r["size"] for r in found)
    assert sorted(found) == sorted(mix_sources(docs.repartition(7)).collect())
    taken = {}
    for r in found:
        taken[r.source_size, r.target] = taken.get((r.source_size, r.target), 0) + r.taken
    assert all(abs(n - target) <= 64 for (_, target), n in taken.items())
    assert mixed_documents(docs).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0


def test_likelihoods_use_exact_counts(docs, rows):
    found = score_documents(docs, docs).collect()
    tokens = [words(r[1]) + [None] for r in rows]
    assert sorted(r.n_tokens for r in found) == sorted(map(len, tokens))
    assert all(r.n_known == r.n_tokens and r.train_tokens == sum(map(len, tokens)) for r in found)
    assert all(r.score <= 0 and np.isfinite(r.score) for r in found)
    assert all(abs(r.score) < 1e-9 for r in score_documents(docs, docs.limit(0)).collect())


def test_network_learns_from_every_text(spark):
    """Each of 8 kinds of text has two words in turn; all kinds are learnt, wherever they stand."""
    texts = [(i, f"a{i % 8} b{i % 8} " * (30 + i)) for i in range(64)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").coalesce(1)
    found = score_documents(docs, docs).collect()
    assert len(found) == 64 and all(r.score > 0.6 * r.base_score for r in found)


def test_token_counts_equal_the_tokenizer(docs, rows):
    from tokenizers import Tokenizer, models

    vocabulary = read_vocabulary(tokenizer("piece_bpe_32k.model"))
    plain = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    found = count_tokens(docs, tokenizer("piece_bpe_32k.model")).collect()
    want = sorted((r[0], sum(len(plain.encode(SPACE + w).ids) for w in WORD.findall(r[1] or ""))) for r in rows)
    assert sorted((r.doc_id, r.n_tokens) for r in found) == want
    ties = [("a", -1.0), ("b", -1.0), ("ab", -2.0), ("?", -3.0)]
    assert PieceCounter(ties).count("ab") == len(Tokenizer(models.Unigram(ties, unk_id=3)).encode("ab").ids)


def test_fingerprints_follow_edits(docs, rows):
    found = fingerprint_edits(docs)
    ordered = sorted(rows, key=lambda r: (-r[0], r[1] or ""))
    edits = [with_tail_of_next(a[1] or "", b[1] or "") for a, b in zip(ordered, ordered[1:] + ordered[:1])]
    import hashlib

    got = found.collect()
    assert sorted(r.edited_sha256 for r in got) == sorted(hashlib.sha256(e.encode()).hexdigest() for e in edits)
    prints = {}
    text = {r[0]: r[1] or "" for r in rows}
    for r in got:
        assert prints.setdefault(text[r.doc_id], r.fingerprint) == r.fingerprint
    long = [r for r in got if r.n_chars > 300]
    assert np.mean([r.near_edited for r in long]) > np.mean([r.near_next for r in long]) + 0.3
    assert {(r.id, r.earlier) for r in near_edits(found).collect()} >= {(60 + 3 * i, i) for i in range(25) if len(text[i]) > 300}


def test_toxicity_learns_held_out_words(spark):
    """Insults and harmless words are made up for the test."""
    rng = random.Random(1)
    harmless = [f"word{i}" for i in range(200)]
    data = []
    for i in range(600):
        text = rng.choices(harmless, k=rng.choice([5, 60, 200]))
        if i % 4 == 0:
            text[rng.randrange(len(text))] = rng.choice(["grumblo", "grumblox", "snarkle"])
        data.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame(data, "doc_id bigint, text string, toxic int")
    model = train_toxicity(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    held = [r for r in score_toxicity(docs, model).collect() if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert np.mean([r.predicted == (r.doc_id % 4 == 0) for r in held]) > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "word1 " * 30000)], "doc_id bigint, text string")
    assert drop_toxic(odd, model).count() == 3


def test_nearest_equal_exhaustive_search(spark):
    rng = np.random.default_rng(2)
    data = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((300, 24)).astype(np.float32))]
    data += [(i, data[7][1]) for i in range(300, 340)]
    odd = [(400, None), (401, [0.0] * 24), (402, [float("nan")] * 24), (403, [None] * 24), (None, data[1][1])]
    found = nearest(spark.createDataFrame(data + odd, "vec_id bigint, embedding array<float>")).collect()
    vectors = np.array([v for _, v in data], float)
    for q in range(0, 340, 20):
        score = (vectors * vectors[q]).sum(1)
        order = [i for i in np.lexsort((np.arange(340), -score.round(9))) if i != q][:20]
        got = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])]
        assert got == order


def test_failed_error_bounds_lose_no_measured_vector(spark, monkeypatch):
    """With bounds that rule every vector out, the vectors measured first remain."""
    import attendance.llm.neighbours as neighbours

    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((200, 16)))]
    encode = neighbours.encode
    monkeypatch.setattr(neighbours, "encode", lambda *args: (*encode(*args)[:2], np.full(len(args[0]), -1e6)))
    found = nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    counts = {r["query_id"]: r["count"] for r in found.groupBy("query_id").count().collect()}
    assert counts == {q: 20 for q in range(0, 200, 20)}
    assert nearest(spark.createDataFrame([], "vec_id bigint, embedding array<double>")).count() == 0


def test_packing_keeps_every_token(docs, rows):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    ids = {r[0]: np.array([*plain.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4") for r in rows}
    found = pack(docs, tokenizer("word_bpe_49k.json"), length=512).collect()
    assert sum(r.length for r in found) == sum(len(ids[r[0]]) for r in rows)
    assert all(zlib.crc32(ids[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in found)
    ends = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    assert pack(docs.limit(0), tokenizer("word_bpe_49k.json")).count() == 0


def test_cutting_stock_is_near_its_bound():
    demand = {3: 400, 7: 300, 11: 250, 16: 90, 31: 5}
    patterns = cutting_stock(demand, 32)
    assert all(sum(x * n for x, n in items.items()) <= 32 for _, items in patterns)
    assert {x: sum(t * i.get(x, 0) for t, i in patterns) for x in demand} == demand
    assert sum(t for t, _ in patterns) <= 1.03 * sum(x * n for x, n in demand.items()) / 32 + 5


def test_url_rules_and_models(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")]
    urls = ["http://A.example.com/en/1?x", "https://www.EXAMPLE.com/en/", "http://b.com/#a", None, "no scheme", "http://b.org/x", "http://notcom/"]
    found = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert got[0] == ("a.example.com", "/en/1", "example.com/en/", "block")
    assert got[1] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert got[2] == ("b.com", "/", "com/", "allow")
    assert got[3][:3] == got[4][:3] == ("", "", None)
    assert got[6][2] is None and {v[3] for v in got.values()} <= {"allow", "block"}
