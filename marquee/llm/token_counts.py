"""Exact token counts of a byte-level BPE tokenizer for every prefix of a text.

The tokenizer splits a text into pieces (words with their leading space,
numbers, punctuation, white space) and merges bytes only inside a piece. For
one piece a dynamic programme over its prefixes gives every prefix's count:
the last token of a prefix is the one vocabulary entry that ends there and
that the merges leave whole beside the last token before it, and the count
is one more than the count up to its start. A text's count at any point is
the sum over whole pieces before it plus that entry of the piece it falls
in, so a budget or a cut is answered without encoding anything again.

Pieces are found and hashed with numpy over whole Arrow batches, and each
worker keeps the counts of the pieces it has seen, so a frequent word is
encoded once.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import hash_spans, mix, slices, text_bytes

LETTER, NUMBER, SPACE, OTHER = range(4)
#: White space as the tokenizers' pattern reads it.
SPACES = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Word ends that the pattern splits off after an apostrophe.
CONTRACTIONS = ["s", "t", "m", "d", "re", "ve", "ll"]
#: A worker forgets its pieces beyond this number; they are then counted again.
MAX_PIECES = 1_000_000


@cache
def _classes() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its class, and a random odd value to hash it by."""
    kinds = np.full(0x110000, OTHER, dtype=np.uint8)
    for code in range(0x110000):
        first = unicodedata.category(chr(code))[0]
        if first in "LN":
            kinds[code] = LETTER if first == "L" else NUMBER
    kinds[SPACES] = SPACE
    return kinds, mix(np.arange(1, 0x110001, dtype=np.uint64)) | np.uint64(1)


def _byte_letters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class PrefixCounter:
    """Token counts of all prefixes of a piece, for one byte-level BPE vocabulary."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or not split.get("use_regex", True) or spec["normalizer"]:
            raise ValueError("only byte-level BPE tokenizers without a normalizer are supported")
        if split.get("add_prefix_space") or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("prefix spaces and stripping special tokens are not supported")
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.vocabulary = frozenset(model["vocab"])
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.halves = [(a, b) for a, b in pairs]
        self.ranks = {pair: i for i, pair in enumerate(self.halves)}
        self.made = {a + b: i for i, (a, b) in reversed([*enumerate(self.halves)])}
        self.longest = max(map(len, self.vocabulary))
        self.letters = dict(enumerate(_byte_letters()))
        self.whole: dict[tuple[str, str], bool] = {}
        self.known: dict[int, int] = {}

    def merged(self, text: str) -> list[str]:
        """The tokens of one piece by plain merging, lowest rank first."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.ranks.get(pair, 1 << 60) for pair in zip(parts, parts[1:], strict=False)]
            best = min(ranks)
            if best == 1 << 60:
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _stands(self, before: str, token: str) -> bool:
        """Whether the merges leave ``token`` whole behind the token ``before`` (empty: at the start)."""
        if len(self.whole) > MAX_PIECES:
            self.whole.clear()
        known = self.whole[before, token] = self._apart(before, token) if before else self.merged(token) == [token]
        return known

    def _apart(self, left: str, right: str) -> bool:
        """Whether no merge joins two tokens that stand side by side.

        Both are taken apart again at their border, the later merge first. A
        merge across the border wins if it comes before the one just undone;
        of equal merges the one further left comes first.
        """
        bound = len(self.ranks)
        while True:
            if self.ranks.get((left, right), bound) < bound:
                return False
            made_left, made_right = self.made.get(left, -1), self.made.get(right, -1)
            if made_left > made_right:
                bound, left = made_left, self.halves[made_left][1]
            elif made_right >= 0:
                bound, right = made_right + 1, self.halves[made_right][0]
            else:
                return True

    def prefixes(self, pieces: Iterable[bytes]) -> Iterator[list[int]]:
        """For each piece the token counts of its first 0, 1, 2, ... bytes.

        A piece takes over what it shares with the start of the one before
        it, so sorted pieces are the fastest. Each list is valid until the next is asked for.
        """
        vocabulary, whole, stands = self.vocabulary, self.whole, self._stands
        text, last, counts = "", [""], [0]
        for piece in pieces:
            before, text = text, piece.decode("latin-1").translate(self.letters)
            same = len(commonprefix([before, text]))
            del last[same + 1 :], counts[same + 1 :]
            for end in range(same + 1, len(text) + 1):
                for start in range(max(0, end - self.longest), end):
                    token = text[start:end]
                    if token in vocabulary:
                        known = whole.get((last[start], token))
                        if known or known is None and stands(last[start], token):
                            last.append(token)
                            counts.append(counts[start] + 1)
                            break
            yield counts


@cache
def _counter(definition: str) -> PrefixCounter:
    return PrefixCounter(definition)


def _pieces(codes: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Where the pieces of several texts start; ``begins`` has the start of each text and the end."""
    n = len(codes)
    kind = _classes()[0][codes]
    edge = np.zeros(n + 1, dtype=bool)
    edge[begins] = True
    new = edge[:n].copy()
    new[1:] |= kind[1:] != kind[:-1]
    # Of white space before something else the last character stands apart; a blank joins what follows.
    follows = np.zeros(n, dtype=bool)
    follows[:-1] = (kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edge[1:n]
    new |= follows
    blanks = np.flatnonzero(follows & (codes == 0x20))
    new[blanks + 1] = False
    marks = np.flatnonzero((codes == ord("'")) & new)
    for ending in CONTRACTIONS:
        ends = marks + 1 + len(ending)
        fits = ends <= n
        at, ends = marks[fits], ends[fits]
        for i, letter in enumerate(ending, 1):
            fits = (codes[at + i] == ord(letter)) & ~edge[at + i]
            at, ends = at[fits], ends[fits]
        new[at + 1] = False
        new[ends[ends < n]] = True
    return np.flatnonzero(new)


def _count(texts: pa.Array, counter: PrefixCounter, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each text, and the bytes of its longest prefix of whole pieces with at most ``limit`` tokens."""
    data, offsets = text_bytes(texts)
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    begins = np.searchsorted(leads, offsets)
    starts = _pieces(codes, begins)
    ends = np.append(starts[1:], len(codes))[: len(starts)]
    hashes, first, place = np.unique(hash_spans(codes, _classes()[1], starts, ends), return_index=True, return_inverse=True)
    known = counter.known
    if len(known) > MAX_PIECES:
        known.clear()
    leads = np.append(leads, len(data))
    counts = np.array([known.get(key, -1) for key in hashes.tolist()], dtype=np.int64)
    unseen = np.flatnonzero(counts < 0)
    lows, highs = leads[starts[first[unseen]]].tolist(), leads[ends[first[unseen]]].tolist()
    raw = data.tobytes()
    todo = sorted((raw[low:high], i) for low, high, i in zip(lows, highs, unseen.tolist(), strict=True))
    for (_, i), found in zip(todo, counter.prefixes(piece for piece, _ in todo), strict=True):
        counts[i] = found[-1]
    known.update(zip(hashes[unseen].tolist(), counts[unseen].tolist(), strict=True))
    sums = np.concatenate([[0], np.cumsum(counts[place])])
    pieces = np.searchsorted(starts, begins)
    before = sums[pieces[:-1]]
    last = np.minimum(np.searchsorted(sums, before + limit, side="right") - 1, pieces[1:])
    fits = leads[np.append(starts, len(codes))[last]] - offsets[:-1]
    return sums[pieces[1:]] - before, fits


def _counted(definition: str, limit: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition)
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").fill_null("")
                sizes = np.diff(text_bytes(texts)[1])
                tokens, fits = _count(texts, counter, limit)
                marked = np.zeros(len(texts), dtype=bool)
                for name in counter.special:
                    marked |= pc.match_substring(texts, name).to_numpy(zero_copy_only=False)
                for i in np.flatnonzero(marked):
                    tokens[i], fits[i] = _with_special(texts[int(i)].as_py(), counter, limit)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), pa.array(tokens), pa.array(tokens > limit), pa.array(fits)],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit", "fitting_bytes"],
                )

    return run


def _with_special(text: str, counter: PrefixCounter, limit: int) -> tuple[int, int]:
    """The same for a text that holds special tokens: each counts as one, and the text between them stands alone."""
    total, fitting, at = 0, 0, 0
    while True:
        found = min(((i, -len(name), name) for name in counter.special if (i := text.find(name, at)) >= 0), default=None)
        part = text[at : found[0] if found else len(text)]
        tokens, fits = _count(pa.array([part]), counter, max(0, limit - total))
        if total <= limit:
            fitting += int(fits[0])
        total += int(tokens[0])
        if not found:
            return total, fitting
        total += 1
        if total <= limit:
            fitting += len(found[2].encode())
        at = found[0] + len(found[2])


def count_tokens(docs: DataFrame, definition: str, limit: int = 512) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_tokens, over_limit and fitting_bytes.

    ``definition`` is the text of a tokenizer's JSON file (byte-level BPE).
    Counts are those of the whole text without begin or end tokens; a special
    token's string inside a text counts as that token. ``over_limit`` tells
    whether there are more than ``limit`` tokens, and ``fitting_bytes`` how
    many bytes the longest run of whole pieces within the limit has. A null
    text counts as empty; other columns are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _counted(definition, limit), "doc_id bigint, n_bytes bigint, n_tokens bigint, over_limit boolean, fitting_bytes bigint"
    )


def prefix_token_counts(text: str, definition: str) -> list[tuple[int, int]]:
    """(bytes, tokens) for every prefix of a text that ends inside or behind a word, number or sign.

    Each count is exact for the text cut there. Prefixes that end in white
    space are left out: there the tokenizer would split the cut text in another way.
    """
    counter = _counter(definition)
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    starts = _pieces(codes, np.array([0, len(codes)])).tolist()
    out, size, total = [(0, 0)], 0, 0
    for start, end in zip(starts, [*starts[1:], len(codes)], strict=False):
        piece = text[start:end]
        counts = next(counter.prefixes([piece.encode()]))
        at = 0
        for i, letter in enumerate(piece):
            at += len(letter.encode())
            cut = 0 < i < len(piece) - 1 and piece[0] == "'" and piece[1:] in CONTRACTIONS
            if ord(letter) not in SPACES and not cut:
                out.append((size + at, total + counts[at]))
        size, total = size + at, total + counts[-1]
    return out


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every whole text of ``documents``, against a limit of 512 tokens.

    ``tokenizer`` is the path of the tokenizer's JSON file, read once where
    the job is started; by default ``byte_bpe_50k.json`` in the folder that
    the environment variable ``TOKENIZER_DIR`` names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return count_tokens(docs.withColumn("doc_id", F.col("doc_id").cast("bigint")), definition)
