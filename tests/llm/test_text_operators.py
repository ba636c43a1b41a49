"""Text operators against plain versions, on made-up texts with odd rows among them."""

import os
import random
import time
import re

import pytest
from pyspark.sql import functions as F

from marquee.llm.decontamination import find_leaks
from marquee.llm.languages import identify_languages, learn_trigrams, page_text
from marquee.llm.licenses import license_rules, scan_licenses
from marquee.llm.mixing import mix_sources
from marquee.llm.quality import fit_quality, score_quality
from marquee.llm.repeated_lines import remove_repeated_lines
from marquee.llm.token_counts import count_tokens, prefix_token_counts

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ODD = [(900, None), (901, ""), (902, " \n "), (903, "x" * 50_000), (None, "no id")]


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, lang string")


def words(seed, n):
    random.seed(seed)
    return " ".join(f"w{random.randrange(10**6)}" for _ in range(n))


def lines_removed(rows, min_words):
    """doc_id -> text left, by looking every run of lines up among all earlier ones."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        lines = [tuple(line.translate(LOWER).split()) for line in text.split("\n")]
        gone = set()
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                if lines[a] and lines[b] and sum(map(len, lines[a : b + 1])) >= min_words:
                    run = tuple(lines[a : b + 1])
                    gone |= set(range(a, b + 1)) if run in seen else set()
                    seen.add(run)
        kept, cut = [], False
        for i, line in enumerate(text.split("\n")):
            cut = i in gone if lines[i] else cut
            kept += [] if cut else [line]
        out[doc_id] = "\n".join(kept)
    return out


def test_repeated_lines_equal_a_search_of_all_runs(spark, empty):
    random.seed(3)
    stock = ["a b c", "d", "e f", "", "g h i j k l m n o", "A B c", "x y z w v u t s", "p q"]
    rows = [(i, "\n".join(random.choice(stock) for _ in range(random.randint(0, 12)))) for i in range(150)]
    docs = spark.createDataFrame([(*r, 1) for r in rows + ODD], "doc_id long, text string, first int")
    found = {r.doc_id: r.text for r in remove_repeated_lines(docs, min_words=8).collect()}
    assert found == lines_removed(rows, 8) | dict(ODD)
    assert remove_repeated_lines(empty).count() == 0


def test_short_lines_go_where_many_documents_have_them(spark):
    lines = {"Share this with friends": 12, "Only a few have this": 9, "Read more": 12}  # made-up boilerplate
    rows = [(i, "\n".join(x for line, n in lines.items() for x in (words(100 * i + n + len(line), 9), line) if i < n or x != line)) for i in range(12)]
    left = {r.doc_id: r.text.split("\n") for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {line: sum(line in text for text in left.values()) for line in lines} == {"Share this with friends": 1, "Only a few have this": 9, "Read more": 12}
    assert lines.keys() <= set(left[0])


def test_token_counts_equal_the_tokenizers(spark, empty):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, definition = tokenizers.Tokenizer.from_file(path), open(path, encoding="utf-8").read()
    random.seed(1)
    parts = ["it's", "'re", "'", " ", "  ", "\n", "<|endoftext|>", "Hello", "é", "12", "!!", "'st", "　", "?'d", "漢字", "\r\n"]
    rows = [(i, "".join(random.choices(parts, k=random.randint(0, 14)))) for i in range(400)] + ODD
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for (_, text), row in zip(rows, count_tokens(docs, definition, limit=5).collect(), strict=True):
        expected = len(plain.encode(text or "", add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((text or "").encode()), expected, expected > 5)
        cut = (text or "").encode()[: row.fitting_bytes].decode()
        assert len(plain.encode(cut, add_special_tokens=False).ids) <= 5
    text = "It's the naïve 2024 edition, isn't it?"
    for size, tokens in prefix_token_counts(text, definition):
        assert tokens == len(plain.encode(text.encode()[:size].decode("utf-8", "ignore"), add_special_tokens=False).ids)
    assert count_tokens(empty, definition).count() == 0


def test_licenses(spark, empty):
    rows = [
        (1, "Under the MIT License. See the mit\nlicense!"),
        (2, "GNU Lesser General Public License, version 3"),
        (3, "mit, license-free: Licensed under the Apache License, Version 2.0"),
        *ODD,
    ]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (2, 2, 6, "mit")
    assert (found[2].base_labels, found[2].labels) == ("gpl", "gpl,lgpl-3.0")
    assert found[3].labels == "apache,apache-2.0,mit" and found[3].first_word == 0
    assert (found[900].n_words, found[900].labels, found[900].score, found[900].first_word) == (0, "", 0.0, None)
    assert len(license_rules()) > 200 and scan_licenses(empty).count() == 0


def test_licenses_with_an_attached_version_get_it(spark):
    names = {"LGPLv3": "lgpl-3.0", "AGPLv3": "agpl-3.0", "LGPL-2.1": "lgpl-2.1", "MPL-2.0": "mpl-2.0", "GPL 3": "gpl-3.0", "MPL v1.1": "mpl-1.1"}
    names |= {"lgplv": "", "SPDX-License-Identifier:Apache-2.0": "apache-2.0", "SPDX-License-Identifier:\tApache-2.0": "apache-2.0"}
    rows = [(i, f"Released under {name}.") for i, name in enumerate(names)]
    found = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[i] for i in range(len(names))] == list(names.values())


def test_license_rules_find_what_a_search_of_every_rule_finds(spark):
    random.seed(5)
    parts = ["GPL", "v2", "version 3", "GNU", "Lesser General Public License,", "LGPLv2.1", "MIT", "license", "BSD", "3-clause", "\n", "Apache", "mpl-2.0"]
    rows = [(i, " ".join(random.choices(parts, k=random.randint(0, 9)))) for i in range(300)]
    for row in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        text = rows[row.doc_id][1].translate(LOWER)
        spans = [(*m.span(), i) for i, rule in enumerate(license_rules()) for m in rule.pattern.finditer(text)]
        left = [a for a in spans if not any((b[0] <= a[0] and a[1] <= b[1]) and (b[:2] != a[:2] or b[2] < a[2]) for b in spans)]
        labels = {license_rules()[i].label for *_, i in left} | set(filter(None, row.base_labels.split(",")))
        assert row.labels == ",".join(sorted(labels)), text


def test_benchmark_items_with_other_values_are_leaks_if_consistent(spark, empty):
    item = "A train leaves Boston at 3 pm and travels 120.5 km to Chicago, where Anna waits for 3 hours."
    other = "A train leaves Denver at 7 pm and travels 80 miles to Dallas, where Maria waits for {} days."
    rows = [(1, "Intro. " + other.format(7) + " More."), (2, other.format(9)), (3, item), (4, words(1, 99)), *ODD]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id int, text string")
    assert sorted((r.doc_id, r.item_id) for r in find_leaks(docs, items).collect()) == [(1, 1), (3, 1)]
    assert find_leaks(empty, items).count() == 0 and find_leaks(docs, items.limit(0)).count() == 0


def test_short_and_changed_items_are_leaks_wherever_they_stand(spark):
    item = words(7, 15).split()
    changed = " ".join([*item[:7], "other", *item[8:]])
    texts = [changed, *(words(10 + n, n) for n in (3, 6, 7, 8))]  # made-up questions, the first with another word in its middle
    rows = [(10 * i + shift, f"{words(50 + shift, 20 + shift)} {text} {words(60, 9)}") for i, text in enumerate(texts) for shift in range(4)]
    items = spark.createDataFrame(list(enumerate([" ".join(item), *texts[1:]])), "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert found == {(10 * i + shift, i) for i in range(5) for shift in range(4)}


def test_mix_reads_everything_and_keeps_its_limits(spark, empty):
    rows = [(i, "a b c d", "big" if i % 10 else None) for i in range(2000)] + [(5000, None, "silent")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, max_passes=3, block_tokens=500).cache()
    reads = {r.source: (r.n, r.docs) for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("docs")).collect()}
    assert reads == {"big": (1800, 1800), None: (600, 200), "silent": (1, 1)}
    budget = mix_sources(docs, max_passes=None, budget=4000, block_tokens=500)
    assert abs(budget.where("source is null").count() - 500) < 20
    assert mix_sources(empty).count() == 0


def test_quality_on_held_out_rows_and_without_labels(spark, empty):
    rows = [(i, words(i, 30) if i % 3 else re.sub(" ", "*** ", words(i, 30)), i % 3 and 1) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    scored = score_quality(docs.select("doc_id", "text"), fit_quality(docs.drop("quality"), docs.select("doc_id", "quality")))
    held = scored.join(docs.select("doc_id", "quality"), "doc_id").where("held_out").collect()
    assert len(held) > 40 and sum(r.predicted == r.quality for r in held) >= 0.95 * len(held)
    odd = score_quality(spark.createDataFrame(ODD, "doc_id long, text string"), fit_quality(docs, docs.limit(0))).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert score_quality(empty, fit_quality(empty, docs)).count() == 0


def test_page_language_weighs_all_evidence(spark, empty):
    texts = {"en": "the house and the garden are near the river", "fr": "la maison et le jardin sont près de la rivière"}
    docs = [(i, texts[lang], None, lang) for i, lang in enumerate(["en", "fr"] * 20)]
    langs, table = learn_trigrams(spark.createDataFrame(docs, empty.schema))
    pages = [(i, f"https://a.example.{lang}/x", f'<html lang="{lang}"><p>{texts[lang]}</p>') for i, lang in enumerate(["en", "fr"] * 20)]
    pages += [(100, "https://a.example.fr/y", '<html lang="fr"><p></p>'), (101, None, None), (102, "", f"<p>{texts['fr']}</p>")]
    frame = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, host int")
    found = {r.page_id: r for r in identify_languages(frame, langs, table).collect()}
    assert len(found) == len(pages) and [found[i].lang for i in (0, 1, 100, 102)] == ["en", "fr", "fr", "fr"]
    assert found[100].text_lang is None and found[101].host is None and found[101].lang in langs
    assert identify_languages(frame.limit(0), langs, table).count() == 0
    assert identify_languages(frame, *learn_trigrams(empty)).where("lang is null").count() == len(pages)


def test_broken_markup_is_read_in_one_pass(spark):
    size = 1 << 20
    pages = [tag * (size // len(tag)) for tag in ("<!-- ", "<nav>", "<", "<script>", "<div class=ad>", "<html ")]
    pages += ["<nav>menu</nav>text<!-- note -->s &amp; <b>more</b><script>if (a < b) c</script>", f"<title>{'x' * size}</title>left"]
    frame = spark.createDataFrame(list(enumerate(pages)), "id int, html string")
    start = time.monotonic()
    found = {r.id: r.text.split() for r in frame.select("id", page_text(frame.html).alias("text")).collect()}
    assert time.monotonic() - start < 20
    assert found[0] == found[1] == found[3] == [] and found[6] == ["text", "s", "more"] and found[7] == ["left"]
