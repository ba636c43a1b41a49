"""License notices in texts, by ordered signature rules behind a keyword gate.

``license_rules.txt`` holds the rules in order of priority. A rule names
words that every match must contain. The words of all texts are hashed
once, and only texts that hold all of a rule's words are searched with its
pattern, so a text without such words costs no regular expression at all.
A version may be attached to a word: "lgplv3" counts as "lgpl" here.

Matches may overlap ("GNU General Public License" lies inside "GNU Lesser
General Public License, version 3"). A match that lies within another one
is dropped; of two equal spans the rule that stands first wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from marquee.llm.words import LETTERS, hash_word, hash_words, slices

#: Phrases that always give their label, wherever their words stand next to each other.
PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}
COLUMNS = (
    "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double, n_notices bigint"
)
_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def _spaced(pattern: str) -> re.Pattern:
    """A rule's pattern with any white space for each blank, and none where the blank is optional."""
    return re.compile(pattern.replace("[- ]", r"[-\s]").replace(" ?", r"\s*").replace(" ", r"\s+"))


class Rule(NamedTuple):
    label: str
    weight: float
    words: tuple[str, ...]
    pattern: re.Pattern


class Notice(NamedTuple):
    start: int
    end: int
    rule: int


@cache
def license_rules() -> tuple[Rule, ...]:
    """The rules of ``license_rules.txt``, most specific first."""
    rules = []
    for line in files(__package__).joinpath("license_rules.txt").read_text(encoding="utf-8").splitlines():
        if line and not line.startswith("#"):
            label, weight, words, pattern = line.split(" | ", 3)
            rules.append(Rule(label, float(weight), tuple(words.split()), _spaced(pattern)))
    return tuple(rules)


def outermost(notices: list[Notice]) -> list[Notice]:
    """Matches that lie within no other match; of equal spans the first rule's."""
    kept: list[Notice] = []
    for notice in sorted(notices, key=lambda n: (n.start, -n.end, n.rule)):
        if not kept or notice.end > kept[-1].end:
            kept.append(notice)
    return kept


def notices(text: str, rules: list[int]) -> list[Notice]:
    """The license notices that the given rules find in a text, by character."""
    text, known = text.translate(_LOWER), license_rules()
    return outermost([Notice(*m.span(), i) for i in rules for m in known[i].pattern.finditer(text)])


@cache
def _gate() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all rule words with and without a version, in order; the word each stands for; and which words each rule needs."""
    rules = license_rules()
    words = sorted({word for rule in rules for word in rule.words})
    versions = ["", *(f"{v}{digit}" for v in ("", "v") for digit in range(10)), *(f"v{a}{b}" for a in range(10) for b in range(10))]
    forms = {word + version: i for i, word in enumerate(words) for version in versions}
    forms |= {word: i for i, word in enumerate(words)}
    hashes = hash_words(pa.array(list(forms))).hashes
    order = np.argsort(hashes)
    needs = np.array([[word in rule.words for word in words] for rule in rules])
    return hashes[order], np.array(list(forms.values()))[order], needs


def _places(hashes: np.ndarray, offsets: np.ndarray, phrase: str) -> np.ndarray:
    """First words of all places of a phrase that do not run over the end of a text."""
    wanted = [hash_word(word) for word in phrase.split()]
    n = len(hashes) - len(wanted) + 1
    if n <= 0:
        return np.empty(0, dtype=np.int64)
    hit = np.ones(n, dtype=bool)
    for i, value in enumerate(wanted):
        hit &= hashes[i : n + i] == np.uint64(value)
    at = np.flatnonzero(hit)
    text = np.searchsorted(offsets, at, side="right") - 1
    return at[at + len(wanted) <= offsets[text + 1]]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rules, (gate, meant, needs) = license_rules(), _gate()
    for batch in batches:
        for part in slices(batch):
            hashes, _, _, offsets = hash_words(part.column("text"), LETTERS)
            rows = part.num_rows
            base: list[list[tuple[int, str]]] = [[] for _ in range(rows)]
            for label, phrase in PHRASES.items():
                for at in _places(hashes, offsets, phrase).tolist():
                    row = int(np.searchsorted(offsets, at, side="right")) - 1
                    base[row].append((at - int(offsets[row]), label))
            place = np.minimum(np.searchsorted(gate, hashes), len(gate) - 1)
            at = np.flatnonzero(gate[place] == hashes)
            held = np.zeros((rows, needs.shape[1]), dtype=bool)
            held[np.searchsorted(offsets, at, side="right") - 1, meant[place[at]]] = True
            out = []
            for row in range(rows):
                places = [at for at, _ in base[row]]
                own = {label for _, label in base[row]}
                found: list[Notice] = []
                if held[row].any() and len(open_rules := np.flatnonzero(~(needs & ~held[row]).any(axis=1))):
                    found = notices(part.column("text")[row].as_py(), open_rules.tolist())
                doubt = float(np.prod([1 - rules[n.rule].weight for n in found])) * (0.4 if own else 1.0)
                out.append(
                    {
                        "n_words": int(offsets[row + 1] - offsets[row]),
                        "n_base": len(places),
                        "first_word": min(places, default=None),
                        "last_word": max(places, default=None),
                        "base_labels": ",".join(sorted(own)),
                        "labels": ",".join(sorted(own | {rules[n.rule].label for n in found})),
                        "score": 1 - doubt,
                        "n_notices": len(found),
                    }
                )
            kinds = {"score": pa.float64(), "base_labels": pa.string(), "labels": pa.string()}
            names = list(out[0]) if out else []
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array([r[c] for r in out], type=kinds.get(c, pa.int64())) for c in names)],
                names=["doc_id", *names],
            )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with its license labels.

    Words are runs of letters, digits and non-ASCII characters, A-Z read as
    a-z. ``n_base`` counts the places of the phrases in ``PHRASES``;
    ``first_word`` and ``last_word`` are their first and last starting word,
    null without any. ``labels`` adds what the rules find to ``base_labels``;
    both are distinct, sorted and joined by commas. ``score`` is the chance
    that at least one notice is real, from the rules' weights. A null text
    counts as empty: no words, no labels, score 0. Other columns are ignored.
    """
    return docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(_scan, COLUMNS)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every whole text of ``documents``."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
