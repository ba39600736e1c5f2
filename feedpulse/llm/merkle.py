"""A Merkle manifest of a dataset: one root hash, and for each row a proof that it belongs to it.

Every row is a leaf.  The leaves of a group (a language, say) are sorted and
hashed upward, ``fanout`` neighbours at a time, to the root of the group; the
roots of the groups are hashed likewise to the root of the dataset.  A run at the
end of a level may be shorter, and a single node is hashed alone.

1. Rows are sorted across the cluster and numbered within their group.  Runs of
   ``fanout ** height`` leaves form aligned blocks, each with its own subtree.
2. Blocks acquire the upper part of their proofs by a butterfly exchange.  In
   round ``r`` the blocks whose numbers differ only in digit ``r`` (to the base
   ``fanout``) swap the roots of the subtrees they know.  Each hashes the common
   ancestor for itself, so after the last round every block holds all siblings up
   to the root and nothing is sent down again.  A group's blocks are filled up to a
   power of ``fanout`` with empty ones, which learn and pass on roots like the others.
3. Each block adds the siblings within its own subtree.

Only digests are shuffled, never the rows.  A round moves one row for each block.

Nulls are hashed as nulls and are equal to each other; a null group comes first.
Rows with equal sort keys are ordered by their hash, so repeated rows are leaves of
their own with defined places.  An empty table has no root and gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.llm.numbering import numbered
from feedpulse.session import stored

FANOUT = 2
#: Levels of a block's own subtree.
HEIGHT = 12

STEP = "struct<before: string, after: string>"


def leaf_hash(values: Sequence[Column]) -> Column:
    """SHA-256 (hex) of the values, each ``-`` if null, else its length in UTF-8 bytes, ``:`` and itself."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]).cast("binary"), 256))


def _levels(leaves: list[bytes], height: int, fanout: int) -> list[list[bytes]]:
    """All levels of a subtree, the leaves first; ``height`` levels are hashed."""
    levels = [leaves]
    for _ in range(height):
        last = levels[-1]
        levels.append([sha256(b"".join(last[a : a + fanout])).hexdigest().encode() for a in range(0, len(last), fanout)])
    return levels


def _height(leaves: int, fanout: int) -> int:
    height = 0
    while fanout**height < leaves:
        height += 1
    return height


def exchange(roots: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Butterfly exchange: add ``top``, the root of each group, and ``upper``, the siblings on the way to it.

    ``roots`` has grp, block (numbers from 0 without gaps), blocks (their number in
    the group) and node, the root of the block's subtree.
    """
    most = roots.agg(F.max("blocks")).first()[0] or 0
    rounds = _height(most, fanout)
    width = F.greatest(F.lit(1), F.lit(1), *[F.when(F.col("blocks") > fanout**r, fanout ** (r + 1)) for r in range(rounds)])
    spare = F.explode(F.when(F.col("block") == F.col("blocks") - 1, F.sequence("block", width - 1)).otherwise(F.array("block")))
    state = roots.select("grp", "blocks", F.col("block").alias("real"), spare.alias("block"), "node").select(
        "grp", "blocks", "block", F.when(F.col("real") == F.col("block"), F.col("node")).alias("top"), F.expr(f"CAST(array() AS array<{STEP}>)").alias("upper")
    )
    for r in range(rounds):
        digit = F.floor(F.col("block") / F.lit(fanout**r)) % fanout
        peers = Window.partitionBy("grp", (F.col("block") - digit * fanout**r))
        swapped = state.withColumn("known", F.sort_array(F.collect_list(F.when(F.col("top").isNotNull(), F.struct("block", "top"))).over(peers)))
        step = F.expr(
            "struct(array_join(transform(filter(known, x -> x.block < block), x -> x.top), '') AS before,"
            " array_join(transform(filter(known, x -> x.block > block), x -> x.top), '') AS after)"
        )
        parent = F.when(F.size("known") > 0, F.sha2(F.expr("array_join(known.top, '')").cast("binary"), 256))
        open_ = F.col("blocks") > fanout**r
        state = swapped.select(
            "grp", "blocks", "block",
            F.when(open_, parent).otherwise(F.col("top")).alias("top"),
            F.when(open_, F.array_append("upper", step)).otherwise(F.col("upper")).alias("upper"),
        )
    return state.where("block < blocks")


def manifest(
    rows: DataFrame, columns: Sequence[str], group: str, key: str, kept: Column | None = None, fanout: int = FANOUT, height: int = HEIGHT
) -> DataFrame:
    """The root of the dataset and the proof of every row.

    ``columns`` are hashed, and the rows are grouped and sorted by ``group`` and
    ``key``.  Returns grp, key, leaf, kept (any string to carry along), subroot, root
    and proof.  A step of a proof holds the siblings before and after the node;
    :func:`fold` leads from leaf to root.
    """
    kept = F.lit(None) if kept is None else kept
    leaves = rows.select(
        F.col(group).alias("grp"), F.col(key).alias("key"), leaf_hash([F.col(c) for c in columns]).alias("leaf"), kept.cast("string").alias("kept")
    )
    size = fanout**height
    blocks = numbered(leaves, ["grp"], ["key", "leaf"]).groupBy("grp", "n", F.floor(F.col("place") / size).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "key", "leaf", "kept"))).alias("rows")
    )
    blocks = stored(blocks, "blocks")

    def root(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = []
            for n, found in zip(batch.column("n").to_pylist(), batch.column("leaves"), strict=True):
                nodes.append(_levels([x.encode() for x in found.as_py()], min(height, _height(n, fanout)), fanout)[-1][0].decode())
            yield pa.record_batch([batch.column("grp"), batch.column("block"), batch.column("n"), pa.array(nodes, pa.string())], ["grp", "block", "n", "node"])

    schema = blocks.select("grp", "block", "n").schema.add("node", "string")
    roots = blocks.select("grp", "block", "n", F.col("rows.leaf").alias("leaves")).mapInArrow(root, schema)
    roots = stored(roots.select("grp", "block", F.ceil(F.col("n") / size).alias("blocks"), "node"), "roots")
    uppers = stored(exchange(roots, fanout), "uppers")

    groups = uppers.where("block = 0").select("grp", "top")
    groups = groups.select(
        F.lit(0).alias("grp"), F.col("grp").alias("name"), F.col("top").alias("node"),
        (F.row_number().over(Window.orderBy("grp")) - 1).cast("long").alias("block"), F.count("*").over(Window.partitionBy()).alias("blocks"),
    )
    groups = stored(groups, "groups")
    tops = exchange(groups, fanout).select("block", F.col("top").alias("root"), F.col("upper").alias("last"))
    tops = groups.select("name", "block").join(tops, "block").select("name", "root", "last")
    paths = uppers.join(tops, F.col("grp").eqNullSafe(F.col("name"))).select(
        F.col("grp").alias("_grp"), F.col("block").alias("_block"), F.col("top").alias("subroot"), "root", F.concat("upper", "last").alias("upper")
    )
    same = F.col("grp").eqNullSafe(F.col("_grp")) & (F.col("block") == F.col("_block"))
    whole = blocks.join(stored(paths, "paths"), same).select("grp", "n", "rows", "subroot", "root", "upper")

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, n in enumerate(batch.column("n").to_pylist()):
                rows = batch.column("rows")[k].values
                levels = _levels([x.encode() for x in rows.field("leaf").to_pylist()], min(height, _height(n, fanout)), fanout)
                befores, afters = [], []
                for i in range(len(rows)):
                    for level in levels[:-1]:
                        a = i - i % fanout
                        befores.append(b"".join(level[a:i]))
                        afters.append(b"".join(level[i + 1 : a + fanout]))
                        i //= fanout
                steps = pa.StructArray.from_arrays([pa.array(befores, pa.string()), pa.array(afters, pa.string())], ["before", "after"])
                bounds = pa.array(range(0, len(befores) + 1, len(levels) - 1) if len(levels) > 1 else [0] * (len(rows) + 1), pa.int32())
                own = pa.ListArray.from_arrays(bounds, steps)
                for a in range(0, len(rows), 512):
                    part = rows.slice(a, 512)
                    of_block = [batch.column(c).take(pa.array([k] * len(part))) for c in ("grp", "subroot", "root", "upper")]
                    yield pa.record_batch([*(part.field(c) for c in ("key", "leaf", "kept")), own.slice(a, 512), *of_block], names)

    steps = uppers.schema["upper"].dataType
    schema = leaves.select("key", "leaf", "kept").schema.add("own", steps)
    for name, of in (("grp", leaves.schema["grp"].dataType), ("subroot", "string"), ("root", "string"), ("upper", steps)):
        schema = schema.add(name, of)
    names = schema.names
    proved = whole.mapInArrow(prove, schema)
    return proved.select("grp", "key", "leaf", "kept", "subroot", "root", F.concat("own", "upper").alias("proof"))
