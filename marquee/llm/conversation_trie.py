"""The prefix trie of conversations, as a table with one row per node.

A conversation's prefixes are named by 128-bit digests, each made from the
one before and the next turn. Copies of a whole conversation are counted once and
carry their number along. Every other conversation is the owner of those of its prefixes that
no smaller conv_id has; these are always its last ones. So each node has one
owner, and the sums over a node's subtree can be added up from conversations
in any grouping.

Each task takes conversations in blocks. It lists the distinct digests of a
block, gives them slots by a minimal perfect hash and checks every slot
against its digest. Counts are scattered into flat arrays by slot and added
to the parents' slots from the deepest level up. Spark then sums the blocks' nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from marquee.llm.words import mix
from marquee.session import materialize

_ROOT = bytes(16)
_BLOCK_TURNS = 1 << 19
_IDS = 1 << 16


@F.arrow_udf(ArrayType(BinaryType()))
def _prefixes(turns: pa.Array) -> pa.Array:
    """The digests of all prefixes of each list of turn digests, from the empty one."""
    out = []
    for digests in turns.to_pylist():
        path = [_ROOT]
        for digest in digests or ():
            path.append(hashlib.blake2b(path[-1] + digest, digest_size=16).digest())
        out.append(path)
    return pa.array(out, type=pa.list_(pa.binary()))


class PerfectHash:
    """Slots 0 to n-1 for n distinct 128-bit keys, given as rows of two 64-bit halves.

    Keys fall into a bit table; those that meet no other stay and the rest try
    the next, smaller table. A key's slot is the number of set bits before its own.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        taken, left = 0, keys
        while len(left):
            place = self._place(left, len(self.tables), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            self.tables.append((alone, np.cumsum(alone) - 1 + taken))
            taken += int(alone.sum())
            left = left[~alone[place]]
        self.keys = np.empty_like(keys)
        self.keys[self._slots(keys)] = keys

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys[:, 0] + mix(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots = np.full(len(keys), -1)
        waiting = np.arange(len(keys))
        for level, (alone, ranks) in enumerate(self.tables):
            place = self._place(keys[waiting], level, len(alone))
            here = alone[place]
            slots[waiting[here]] = ranks[place[here]]
            waiting = waiting[~here]
        return slots

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slots of known keys, each checked against the key that holds it."""
        slots = self._slots(keys)
        if (slots < 0).any() or (self.keys[slots] != keys).any():
            raise KeyError("a digest has no slot of its own")
        return slots


_NODE = "digest binary, parent binary, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"


def _block_nodes(block: pa.RecordBatch) -> pa.RecordBatch:
    """The nodes on the paths of some conversations, with the sums that these conversations bring."""
    path, words = block.column("path"), block.column("words")
    lengths = np.diff(path.offsets.to_numpy())
    keys = np.frombuffer(b"".join(path.flatten().to_pylist()), dtype=np.uint64).reshape(-1, 2)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    depth = np.arange(len(keys)) - np.repeat(starts, lengths)
    tokens = np.zeros(len(keys), dtype=np.int64)
    tokens[depth > 0] = words.flatten().to_numpy(zero_copy_only=False)
    copies = np.repeat(block.column("copies").to_numpy(), lengths)
    owned = depth >= np.repeat(block.column("owned_from").to_numpy(), lengths)

    order = np.lexsort((keys[:, 1], keys[:, 0]))
    fresh = np.ones(len(order), dtype=bool)
    fresh[1:] = (keys[order[1:]] != keys[order[:-1]]).any(axis=1)
    table = PerfectHash(keys[order[fresh]])
    slot = table.slots(keys)
    size = len(table.keys)

    parent, level = np.full(size, -1), np.zeros(size, dtype=np.int64)
    parent[slot[1:][depth[1:] > 0]] = slot[:-1][depth[1:] > 0]
    level[slot] = depth
    smallest = np.full(size, np.iinfo(np.int64).max)
    np.minimum.at(smallest, slot, np.repeat(block.column("conv_id").to_numpy(), lengths))
    convs, children, leaves, saved = (np.zeros(size, dtype=np.int64) for _ in range(4))
    np.add.at(convs, slot, copies)
    np.add.at(children, parent[slot[owned & (depth > 0)]], 1)
    np.add.at(leaves, slot[starts + lengths - 1], block.column("leaf").to_numpy(zero_copy_only=False).astype(np.int64))
    np.add.at(saved, slot, (copies - owned) * tokens)

    by_level = np.argsort(level, kind="stable")
    bounds = np.searchsorted(level[by_level], np.arange(level.max(initial=0) + 2))
    for deep in range(len(bounds) - 2, 0, -1):
        here = by_level[bounds[deep] : bounds[deep + 1]]
        np.add.at(leaves, parent[here], leaves[here])
        np.add.at(saved, parent[here], saved[here])

    digests = pa.FixedSizeBinaryArray.from_buffers(pa.binary(16), size, [None, pa.py_buffer(table.keys.tobytes())]).cast(pa.binary())
    parents = digests.take(pa.array(parent, mask=parent < 0))
    return pa.RecordBatch.from_arrays(
        [digests, parents, *map(pa.array, (level, smallest, convs, children, leaves, saved))],
        names=[column.split()[0] for column in _NODE.split(", ")],
    )


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = batch.column("path").offsets.to_numpy()
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(turns, turns[at] + _BLOCK_TURNS, side="right")) - 1)
            yield _block_nodes(pa.RecordBatch.from_arrays([pa.concat_arrays([x.slice(at, end - at)]) for x in batch.columns], names=batch.schema.names))
            at = end


def _joined_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each digest's pieces of text, which arrive in order, joined by commas."""
    last, sha = None, None
    for batch in batches:
        done = []
        for digest, piece in zip(batch.column("digest").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if digest != last:
                if last is not None:
                    done.append((last, sha.hexdigest()))
                last, sha = digest, hashlib.sha256(piece.encode())
            else:
                sha.update(b"," + piece.encode())
        yield _hash_batch(done)
    if last is not None:
        yield _hash_batch([(last, sha.hexdigest())])


def _hash_batch(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([x[0] for x in rows], pa.binary()), pa.array([x[1] for x in rows], pa.string())], names=["digest", "ends_sha256"]
    )


def _ends(members: DataFrame) -> DataFrame:
    """(digest, ends_sha256) of the conversations that end at each node; their ids are joined in pieces of limited length."""
    piece = F.floor(F.col("conv_id") / _IDS)
    return (
        members.groupBy("digest", piece.alias("piece"))
        .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
        .select("digest", "piece", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))
        .repartition("digest")
        .sortWithinPartitions("digest", "piece")
        .select("digest", "ids")
        .mapInArrow(_joined_hashes, "digest binary, ends_sha256 string")
    )


def _turn_digest(role: Column, text: Column) -> Column:
    return F.unhex(F.md5(F.encode(F.concat(F.length(role), F.lit(":"), role, text), "utf-8")))


def conversation_trie(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations in ``turns`` (conv_id, turn, role, text).

    A conversation's turns are taken by turn, null turns first; turns with the same number
    by role and by a hash of role and text. A null role or text counts as
    empty. ``ids`` (conv_id) may name further conversations without any turn; they end at the root. Rows
    with a null conv_id are left out. Without conversations there are no rows; other columns are ignored.

    conv_id is the smallest conversation that starts with the prefix,
    parent_conv_id that of the prefix one turn shorter (null for the root, depth 0). n_convs counts
    the conversations with the prefix, n_children the prefixes one turn longer, n_leaves those
    without longer ones in the subtree, the node itself included. saved_tokens is how many words need no second
    reading if each node of the subtree is read once. ends_sha256 is the hash
    of the comma-joined ids, ascending, of the conversations that end here.

    One conversation's digests must fit into a task's memory (20 bytes a turn), its texts need not.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        "turn",
        role.alias("role"),
        _turn_digest(role, text).alias("digest"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"),
    )
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id"), turn.alias("turn"))
    if ids is not None:
        rows = rows.unionByName(ids.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id")), allowMissingColumns=True)
    conversations = materialize(
        rows.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .select("conv_id", _prefixes(F.col("turns.digest")).alias("path"), F.col("turns.words").alias("words"))
        .withColumn("digest", F.element_at("path", -1))
    )
    copies = conversations.groupBy("digest").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies")).drop("digest")
    distinct = materialize(conversations.drop("digest").join(copies, "conv_id"))

    steps = distinct.select("conv_id", F.size("path").alias("n"), F.posexplode("path").alias("depth", "digest"))
    owners = steps.groupBy("digest").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.bool_and(F.col("depth") == F.col("n") - 1).alias("childless")
    )
    owned = owners.groupBy("conv_id").agg(F.min("depth").cast("bigint").alias("owned_from"), F.bool_or("childless").alias("leaf"))
    paths = distinct.join(owned, "conv_id", "left").select(
        "conv_id", "path", "words", "copies", F.coalesce("owned_from", F.lit(2**62)).alias("owned_from"), F.coalesce("leaf", F.lit(False)).alias("leaf")
    )
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    nodes = materialize(
        paths.mapInArrow(_nodes, _NODE)
        .groupBy("digest")
        .agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *[F.sum(x).alias(x) for x in sums])
    )
    parents = nodes.select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, "parent", "left")
        .join(_ends(conversations.select("conv_id", "digest")), "digest", "left")
        .select("conv_id", "depth", "parent_conv_id", *sums, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
