"""Near duplicates among made-up documents that share long passages."""

import random

from attendance.llm.ngram_jaccard import near_duplicates


def test_links_between_sets_with_a_common_passage(spark):
    rng = random.Random(8)
    passages = [[f"p{k}x{i}" for i in range(60)] for k in range(3)]
    texts = []
    for k in range(160):
        own = [f"d{k}x{i}" for i in range(rng.choice([8, 15, 40]))]
        text = passages[k % 3] + own
        texts.append(text)
        for _ in range(k % 4):  # copies of copies drift apart, so that chains leave the first one's reach
            text = list(text)
            text[rng.randrange(len(text))] = f"e{rng.random()}"
            texts.append(text)
    sets = [{tuple(t[i : i + 5]) for i in range(len(t) - 4)} for t in texts]
    group = list(range(len(sets)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            same = len(a & sets[j])
            if 100 * same >= 80 * (len(a) + len(sets[j]) - same):
                low, high = sorted((root(i), root(j)))
                group[high] = low
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == {i: root(i) for i in range(len(texts))}
    assert 3 < len(set(found.values())) < len(texts)
