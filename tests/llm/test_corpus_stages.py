"""Benchmark items of all lengths, and every stage of the corpus pipeline on odd rows; all texts are made up for the tests."""

import random

import pytest

import corpus_pipeline
from marquee.llm.decontamination import find_leaks
from marquee.llm.mixing import mix_sources
from marquee.llm.repeated_lines import remove_repeated_lines


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghiklmnoprstuw") for _ in range(rng.randint(3, 8))) for _ in range(n))


def _leaks(spark, docs, items) -> set[tuple]:
    docs = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    return {(r.doc_id, r.item_id) for r in find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id int, text string")).collect()}


def test_very_short_items_leave_ordinary_texts_alone(spark):
    docs = ["She was 42 then. Nobody asked why.", "Question\n42\nnext", "why", "He said: what colour is the moon? Then he left.", "What colour is a moon?"]
    assert _leaks(spark, docs, ["42", "Why?", "What colour is the moon?", "!"]) == {(1, 0), (2, 1), (3, 2)}


def test_long_lists_of_numbers_are_no_leaks(spark):
    numbers = [str(i * 7919 % 1000) for i in range(20_000)]
    items = ["Sort the list " + " ".join(numbers[:12]), " ".join(numbers[500:510])]
    assert _leaks(spark, [" ".join(numbers), _prose(3, 50), "sort the list " + " ".join(numbers[40:52])], items) == {(0, 1), (2, 0)}


ODD_ROWS = [(900, None), (901, ""), (902, " \n "), (None, "no id"), (7, _prose(7, 60)), (7, _prose(7, 60))]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_removed string, weight string, slot string, words string, predicted int"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, _prose(i, 60)) for i in range(40)] + ODD_ROWS
    spark.createDataFrame([(i, t, "en", "web", len(t or ""), "mine", "w", "s", "x", 5) for i, t in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, _prose(5, 60)[:200]), (2, None), (None, "x")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_keeps_columns_and_clean_documents(spark, tables, name):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stage = dict(corpus_pipeline.STAGES)[name]
    left = stage(spark, docs, tables)
    assert left.columns == docs.columns
    rows = left.collect()
    assert all((r.n_removed, r.weight, r.slot, r.words, r.predicted) == ("mine", "w", "s", "x", 5) for r in rows)
    gone = {5} if name == "benchmark decontamination" else set()
    assert set(range(40)) - {r.doc_id for r in rows} == gone
    assert stage(spark, docs.limit(0), tables).collect() == []


def test_pipeline_reads_every_clean_document(spark, tables):
    order = corpus_pipeline.run(spark, tables)
    assert {r.doc_id for r in order.collect()} >= set(range(40)) - {5}
    assert order.columns.count("weight") == 1


def test_columns_of_the_same_names_are_replaced(spark):
    docs = spark.createDataFrame([(1, "a b", "s", 7, 8)], "doc_id long, text string, source string, pass int, n_removed int")
    row = mix_sources(docs).collect()[0]
    assert (row["pass"], row.n_removed) == (0, 8)
    line = "one two three four five six seven eight nine"
    docs = spark.createDataFrame([(1, line, 9), (2, "\n" + line, 9)], "doc_id long, text string, n_removed int")
    assert {(r.doc_id, r.n_removed, r.text) for r in remove_repeated_lines(docs).collect()} == {(1, 0, line), (2, 1, "")}
