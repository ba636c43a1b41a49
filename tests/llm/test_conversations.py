"""Conversation tries and repairs against plain versions; all chat turns here are made up for the tests."""

import hashlib
import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from marquee.llm.conversation_repair import _Search, repair_conversations, repair_summary
from marquee.llm.conversation_trie import PerfectHash, conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    rows = set()
    for prefix, ids in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[: len(p)] == p for q in members)]
        saved = sum((len(members[p]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", p[-1][1])) for p in below if p)
        ends = [c for c in sorted(ids) if len(conversations[c]) == len(prefix)]
        parent = min(members[prefix[:-1]]) if prefix else None
        children = sum(len(p) == len(prefix) + 1 for p in below)
        rows.add((min(ids), len(prefix), parent, len(ids), children, len(leaves), saved, _sha(",".join(map(str, ends)))))
    return rows


def _trie_rows(df) -> list[tuple]:
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    return [tuple(r) for r in df.select(*columns).collect()]


def test_trie_equals_plain_version(spark):
    rng = random.Random(5)
    texts = ["", "yes", "one two", "a b  c\nd"]
    conversations = {
        c: [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 3, 6]))]
        for c in rng.sample(range(300_000), 150)
    }
    first = min(conversations)
    conversations |= {c: conversations[first] + [("user", "same")] * 3 for c in range(400_000, 400_040)}
    rows = [(c, t, *turn) for c, turns in conversations.items() for t, turn in enumerate(turns)]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(7)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    found = _trie_rows(conversation_trie(turns, ids))
    assert len(found) == len(set(found))
    assert set(found) == _plain_trie(conversations)


def test_trie_of_odd_rows(spark):
    rows = [(1, None, "user", "hi"), (1, 2, None, None), (2, 1, "user", "hi"), (2, 1, "user", "hi"), (None, 1, "user", "hi")]
    df = spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA + ", depth int, path string")
    plain = _plain_trie({1: [("user", "hi"), ("", "")], 2: [("user", "hi")] * 2})
    assert set(_trie_rows(conversation_trie(df))) == plain
    assert _trie_rows(conversation_trie(df.limit(0))) == []


def test_perfect_hash_is_minimal_and_checked():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 2), dtype=np.uint64)
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(5000))
    with pytest.raises(KeyError):
        table.slots(keys[:, ::-1].copy())


def _plain_repair(rows: list[dict]) -> tuple[int, str]:
    """The cheapest edits among all strings of edits with up to three inserted turns."""
    best = None
    for inserts in range(4):
        for kinds in set(itertools.permutations("I" * inserts + "x" * len(rows))) if len(rows) + inserts < 9 else ():
            slots = [("I",) if k == "I" else ("K", "R", "D") for k in kinds]
            for audit in itertools.product(*slots):
                left, cost, options = iter(rows), 0, [""]
                for kind in audit:
                    row = next(left) if kind != "I" else None
                    fault = row and row["fault"]
                    if kind in "KR" and fault in ("blank", "duplicate"):
                        break
                    cost += {"K": 0, "R": 3, "D": 4, "I": 3}[kind] + 3 * (kind in "KR" and fault == "truncated")
                    options = [o + x for o in options for x in ([row["role"][0]] if kind == "K" else [""] if kind == "D" else "ua")]
                else:
                    if any(re.fullmatch("(s?(ua)+)?", o) for o in options):
                        best = min(best or (cost, "".join(audit)), (cost, "".join(audit)))
    return best


def test_repair_equals_trying_all_edits():
    rng = random.Random(3)
    for n in [0, 1, 2, 3, 4] * 12:
        rows = [{"role": rng.choice(["user", "assistant", "system"]), "text": "x", "fault": rng.choice([None, None, "blank", "truncated"])} for _ in range(n)]
        search = _Search()
        for row in rows:
            search.read(row)
        edits = search.finish()
        assert (sum(e.cost for e in edits), "".join(e.kind for e in edits)) == _plain_repair(rows), rows


def test_repair_settles_edits_early():
    search, most, audit = _Search(), 0, ""
    for i in range(20_000):
        search.read({"role": ["user", "assistant", "user"][i % 3], "text": "x", "fault": [None, "truncated", "blank"][i % 7 % 3]})
        audit += "".join(e.kind for e in search.settled())
        most = max(most, search.unsettled)
    audit += "".join(e.kind for e in search.finish())
    assert most < 100 and len(audit.replace("I", "")) == 20_000


def test_repair_reports_faults_and_texts(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 5, "assistant", "Hi"),
        (2, None, "user", "One."), (2, 3, "user", "Two."),
        (3, None, None, None),
        (4, 0, "tool", "Run."), (4, 1, "assistant", "Done! \n"),
    ]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], SCHEMA + ", cost int, fault string")
    found = {r.conv_id: r for r in repair_summary(df).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (3, 0, 1, 1, 1, 7, "KKDK")
    assert one.repaired_sha256 == _sha("system:Be kind.\nuser:Hello?\nassistant:Hi")
    assert (found[2].audit, found[2].cost, found[2].gaps) == ("KR", 3, 0)
    assert found[2].repaired_sha256 == _sha("user:One.\nassistant:Two.")
    assert (found[3].audit, found[3].cost, found[3].blank, found[3].gaps, found[3].repaired_sha256) == ("D", 4, 1, 0, _sha(""))
    assert (found[4].audit, found[4].illegal) == ("RK", 1)
    edits = repair_conversations(df).where("conv_id = 1").orderBy("step").collect()
    assert [(e.edit, e.turn, e.role, e.fault) for e in edits] == [
        ("K", 0, "system", None), ("K", 1, "user", None), ("D", 1, None, "duplicate"), ("K", 5, "assistant", "truncated")
    ]
    assert repair_summary(df.limit(0)).count() == 0
