"""Repeated byte strings against a plain search; all texts are made up for the tests."""

import os
import random
from collections import Counter

from marquee.llm.repeated_strings import _shared, merged, remove_repeated_strings


def _plain(texts: list[str | None], size: int) -> list[tuple[bytes, int, int]]:
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + size] for t in raw for i in range(len(t) - size + 1))
    out = []
    for t in raw:
        gone = [False] * len(t)
        for i in range(len(t) - size + 1):
            if seen[t[i : i + size]] > 1:
                gone[i : i + size] = [True] * size
        pieces = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((bytes(b for b, g in zip(t, gone) if not g), sum(gone), pieces))
    return out


def _check(spark, texts: list[str | None], size: int, **options) -> None:
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, kept string").repartition(5)
    found = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeated_strings(df, size, **options).collect()}
    assert found == dict(enumerate(_plain(texts, size)))


def _words(rng: random.Random, n: int) -> str:
    return "".join(rng.choice("abcdeé \n") for _ in range(n))


def test_copies_pieces_and_changes(spark):
    rng = random.Random(1)
    base = [_words(rng, rng.choice([50, 300, 900])) for _ in range(25)]
    texts = list(base)
    for _ in range(120):
        text = ""
        for _ in range(rng.randint(1, 5)):
            source = rng.choice(base)
            at = rng.randrange(len(source))
            text += source[at : at + rng.choice([15, 19, 20, 21, 25, 30, 45, 80])] + _words(rng, rng.choice([0, 1, 7]))
        texts.append(text)
    texts += [None, "", "é" * 9, "é" * 10, "é" * 300, "ab" * 200, base[0], base[0]]
    _check(spark, texts, 20)
    _check(spark, texts, 20, sample=1)


def test_group_of_suffixes_over_many_ranges(spark):
    rng = random.Random(3)
    line = _words(rng, 24)
    texts = [_words(rng, 30) + line + _words(rng, 12) for _ in range(300)]
    texts += [t[20:50] + _words(rng, 9) for t in texts[:60]]
    _check(spark, texts, 20, sample=1)


def test_production_length(spark):
    rng = random.Random(2)
    base = [_words(rng, 3000) for _ in range(6)]
    texts = base + [base[i % 6][k : k + n] + _words(rng, 40) for i, (k, n) in enumerate([(0, 199), (7, 205), (500, 230), (900, 260), (900, 2000), (1000, 330)] * 3)]
    _check(spark, texts, 200)


def test_repeated_rows_nulls_and_empty_table(spark):
    text = "A passage made up for this test. " * 2
    df = spark.createDataFrame([(None, text), (None, text), (1, "short")], "doc_id bigint, text string")
    found = sorted((r.n_removed, r.n_spans) for r in remove_repeated_strings(df, 40).collect())
    assert found == [(0, 0), (len(text), 1), (len(text), 1)]
    assert remove_repeated_strings(df.limit(0), 40).collect() == []


def test_merge_of_front_coded_runs():
    rng = random.Random(4)
    for n_runs in (1, 2, 3, 5, 8):
        plain = [sorted(_words(rng, rng.randint(0, 4)).encode() for _ in range(rng.randint(1, 30))) for _ in range(n_runs)]
        runs = []
        for run in plain:
            known = [0, *(len(os.path.commonprefix([a, b])) for a, b in zip(run, run[1:]))]
            runs.append((known, [text[k:] for text, k in zip(run, known)]))
        out = list(merged(runs))
        assert [text for _, _, text, _ in out] == sorted(x for run in plain for x in run)
        assert [shared for *_, shared in out][1:] == [_shared(a[2], b[2]) for a, b in zip(out, out[1:])]
        assert all(plain[run][place] == text for run, place, text, _ in out)
