import random

import pytest

from marquee.llm import near_duplicates as module
from marquee.llm.near_duplicates import near_duplicates

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def groups_by_comparing_all(rows, shingle, percent):
    """doc_id -> (set size, smallest reachable id), from every pair of documents."""
    sets = {}
    for doc_id, text in rows:
        words = [w for w in (text or "").translate(LOWER).replace("\n", " ").replace("\t", " ").split(" ") if w]
        runs = [tuple(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
        sets[doc_id] = set(runs)
    group = {doc_id: doc_id for doc_id in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            same = len(sets[a] & sets[b])
            if a < b and same and 100 * same >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return {k: (len(sets[k]), group[k]) for k in sets}


def edited_copies(seed, n, edits):
    """Made-up texts: copies of one, each with a few words replaced."""
    random.seed(seed)
    base = [f"w{random.randrange(10**6)}" for _ in range(150)]
    out = []
    for i in range(n):
        words = list(base)
        for _ in range(random.randrange(edits)):
            words[random.randrange(len(words))] = f"x{random.randrange(10**6)}"
        out.append((i * 7 + seed, " ".join(words)))
    return out


@pytest.mark.parametrize("large", [module.LARGE_BUCKET, 4])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, large):
    monkeypatch.setattr(module, "LARGE_BUCKET", large)
    monkeypatch.setattr(module, "BLOCK_ROWS", 16)
    rows = edited_copies(1, 90, 12) + edited_copies(2, 20, 5)
    rows += [(5000, None), (5001, ""), (5002, " \n"), (5003, "One two"), (5004, "one\tTWO"), (5005, "one two three"), (5006, "É a b c"), (5007, "é a b c")]
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in rows], "doc_id long, text string, component_id long, items string")
    found = near_duplicates(docs, shingle=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups_by_comparing_all(rows, 4, 80)
    assert len(found) == len(rows) and all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_no_documents_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (3, "a b c d e f")]
    found = near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (3, 1)]
