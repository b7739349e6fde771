"""Merkle manifest of a corpus: one root for all documents, and a witness for each.

Documents are leaves; each source has a tree of its own, and the roots of the sources form
a last tree. Three nodes at a time are hashed into their parent.

Trees grow by appending, and witnesses grow with them. A new leaf starts with an empty
witness. When a node gets its last sibling, all leaves below the siblings are given what
they lacked: the digests to the left and right of their own node. A task appends one block
of 243 leaves, whose place is a multiple of 243, so its subtree is part of the whole tree
wherever it is built. The blocks' roots are then appended in the same way, until one root
is left. Each round holds 243 times fewer nodes than the one before.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borrowlens.llm.common import numbered, slices, stored

ARITY = 3
#: Levels that are built in one task.
LEVELS = 5
BLOCK = ARITY**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Digests left and right of the own node, as bytes, from the leaves up.
WITNESS_TYPE = "array<struct<before: binary, after: binary>>"


def leaf_digest(*fields: Column) -> Column:
    """Hex SHA-256 of a row: each field as its UTF-8 length, a colon and its text; ``-`` for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _parent(digests: list[bytes]) -> bytes:
    return sha256("".join(d.hex() for d in digests).encode()).digest()


class OpenTree:
    """A tree that leaves are appended to, with the witness of each leaf as far as it is known."""

    def __init__(self) -> None:
        self.witnesses: list[list[tuple[bytes, bytes]]] = []
        self._open: list[list[tuple[bytes, int]]] = [[]]  # per level: digest and first leaf of nodes without a parent

    def append(self, digest: bytes) -> None:
        """Add a leaf; every run of siblings that it completes gets its parent."""
        self._open[0].append((digest, len(self.witnesses)))
        self.witnesses.append([])
        level = 0
        while len(self._open[level]) == ARITY:
            self._close(level)
            level += 1

    def _close(self, level: int) -> None:
        """Give the open nodes of a level their parent, and the leaves below them their siblings."""
        run, self._open[level] = self._open[level], []
        digests, firsts = zip(*run)
        for i, first in enumerate(firsts):
            step = b"".join(digests[:i]), b"".join(digests[i + 1 :])
            # Leaves are appended in order, so a run's last node ends where the witnesses end.
            for leaf in range(first, firsts[i + 1] if i + 1 < len(run) else len(self.witnesses)):
                self.witnesses[leaf].append(step)
        if level + 1 == len(self._open):
            self._open.append([])
        self._open[level + 1].append((_parent(list(digests)), firsts[0]))

    def root(self, levels: int = 0) -> bytes:
        """Close what is open and return the root, which lies ``levels`` above the leaves or higher."""
        level = 0
        while level < levels or len(self._open[level]) > 1 or any(self._open[level + 1 :]):
            if self._open[level]:
                self._close(level)
            level += 1
        return self._open[level][0][0]


def _appended(nodes: DataFrame, name: str) -> DataFrame:
    """Append each block of nodes (tree, place, digest) to a tree of its own.

    Adds the nodes' ``witness`` in the block and the ``block_root``; other columns are kept.
    """
    names = [*nodes.columns, "witness", "block_root"]

    def grown(tree: OpenTree, rows: pa.Table) -> pa.RecordBatch:
        # Only a tree's first block can be short without having a full block beside it.
        alone = rows.column("place")[0].as_py() == 0 and rows.num_rows < BLOCK
        root = tree.root(0 if alone else LEVELS)
        witnesses = pa.array([[{"before": b, "after": a} for b, a in w] for w in tree.witnesses], pa.list_(pa.struct([("before", pa.binary()), ("after", pa.binary())])))
        columns = [*rows.combine_chunks().to_batches()[0].columns, witnesses, pa.array([root] * rows.num_rows, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, block, waiting = OpenTree(), None, []
        for part in slices(batches):
            begin = 0
            columns = (part.column(part.schema.get_field_index(c)).to_pylist() for c in ("tree", "place", "digest"))
            for i, (name, place, digest) in enumerate(zip(*columns)):
                if block != (name, place // BLOCK):
                    if block is not None:
                        yield grown(tree, pa.Table.from_batches([*waiting, part.slice(begin, i - begin)]))
                    tree, block, waiting, begin = OpenTree(), (name, place // BLOCK), [], i
                tree.append(digest)
            waiting.append(part.slice(begin))
        if block is not None:
            yield grown(tree, pa.Table.from_batches(waiting))

    dealt = nodes.repartition("tree", F.expr(f"place div {BLOCK}")).sortWithinPartitions("tree", "place")
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in nodes.schema)
    return stored(dealt.mapInArrow(run, f"{schema}witness {WITNESS_TYPE}, block_root binary"), name)


def _grown(nodes: DataFrame, name: str) -> list[DataFrame]:
    """Append nodes (tree, place, digest) round by round until each tree has one root.

    The ``block_root`` of the last round is the tree's root.
    """
    rounds: list[DataFrame] = []
    while not rounds or not nodes.where("place > 0").isEmpty():
        rounds.append(_appended(nodes, name))
        nodes = rounds[-1].where(f"place % {BLOCK} = 0").select("tree", F.expr(f"place div {BLOCK}").alias("place"), F.col("block_root").alias("digest"))
    return rounds


def _extended(rounds: list[DataFrame], last: DataFrame, handed: list[str]) -> DataFrame:
    """Extend the witnesses of the first round by those of their blocks' roots, from the last round down.

    ``last`` is the last round, with further columns ``handed`` down to all leaves of a tree.
    """
    above = last
    for rows in reversed(rounds[:-1]):
        upper = above.select(F.col("tree").alias("upper_tree"), F.col("place").alias("upper_place"), F.col("witness").alias("upper_witness"), *handed)
        own_block = (F.col("tree") == F.col("upper_tree")) & (F.expr(f"place div {BLOCK}") == F.col("upper_place"))
        above = rows.join(upper, own_block).withColumn("witness", F.concat("witness", "upper_witness")).select(*rows.columns, *handed)
    return above


def build_manifest(docs: DataFrame, copy: Column | None = None) -> DataFrame:
    """(doc_id, leaf, witness, subroot, root), one row for each document; digests in hex.

    ``docs`` has the columns doc_id, source, lang, n_chars and text. Sources are ordered
    bytewise with null first, the documents of a source by id with null first; rows that
    repeat an id follow each other in the order of their digests. Other columns are ignored.
    An empty table gives an empty manifest.

    ``copy`` is the leaf of a copy of the document, to be checked with ``folded_root``; it
    comes back as the column ``copy_leaf``.
    """
    leaf = leaf_digest(*map(F.col, FIELDS))
    # Trees are named by their source; the prefix tells the empty name from null.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").cast("long"), F.unhex(leaf).alias("digest"), F.unhex(leaf if copy is None else copy).alias("copy_digest"))
    placed = numbered(stored(leaves, "manifest-leaves"), ["tree"], ["doc_id", "digest"], "place", "manifest-places", few_groups=False)
    rounds = _grown(placed, "manifest-blocks")

    # The last round has one block for each source; its root is the source's leaf in the last tree.
    subroots = rounds[-1].where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("source"), F.col("block_root").alias("digest"))
    source_rounds = _grown(numbered(subroots, ["tree"], ["source"], "place", "manifest-sources"), "manifest-sources")
    sources = _extended(source_rounds, source_rounds[-1].withColumn("root", F.col("block_root")), ["root"])
    upper = sources.select("source", F.col("witness").alias("source_witness"), "root")
    last = rounds[-1].withColumn("subroot", F.col("block_root")).join(upper, F.col("tree") == F.col("source"))
    documents = _extended(rounds, last.withColumn("witness", F.concat("witness", "source_witness")), ["subroot", "root"])

    hexed = [F.lower(F.hex(c)).alias(c) for c in ("subroot", "root")]
    columns = ["doc_id", F.lower(F.hex("digest")).alias("leaf"), "witness", *hexed]
    return documents.select(*columns, *([] if copy is None else [F.lower(F.hex("copy_digest")).alias("copy_leaf")]))


def proof_digest(witness: Column) -> Column:
    """Hex SHA-256 of all digests of a witness in hex, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: F.lower(F.concat(F.hex(s["before"]), F.hex(s["after"])))), ""), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf and a witness; equal to the manifest's if the document is unchanged."""
    return F.aggregate(witness, leaf, lambda node, s: F.sha2(F.concat(F.lower(F.hex(s["before"])), node, F.lower(F.hex(s["after"]))), 256))
