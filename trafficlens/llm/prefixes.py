"""The prefix trie of conversations: every distinct start that some of them share, with what sharing it would save.

Turns are cut into blocks of a fixed number, and a running digest at each block's end tells which conversations are
the same up to there. Equal conversations and equal blocks are then carried on by one representative. Turn by turn,
digests are compared only inside blocks with siblings, that is where conversations that agree up to the block go on
differently; any other block's turns are nodes as they stand.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.frames import stored, with_running_sum

#: Turns in a block.
BLOCK = 8
#: Turn numbers in a part, for counting the turns of a long conversation in several tasks.
PART = 1024
#: What identifies a node: how many turns it has, and two 64-bit digests of them.
NODE = ["depth", "one", "two"]


def numbered(turns: DataFrame) -> DataFrame:
    """Each turn's depth (from 1), two digests of its place, role and text, and its text's length."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = stored(turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.xxhash64(F.lit(1), role, text).alias("one"), F.xxhash64(F.lit(2), text, role).alias("two"), F.length(text).cast("long").alias("chars")
    ))
    part = F.coalesce(F.floor(F.col("turn") / PART), F.lit(-(1 << 62)))
    placed = with_running_sum(hashed, "conv_id", part, [F.col("turn").asc_nulls_first(), F.col("one"), F.col("two")], F.lit(1), "before")
    depth = F.col("before") + 1
    return placed.select("conv_id", depth.alias("depth"), F.xxhash64(depth, "one").alias("one"), F.xxhash64(depth, "two").alias("two"), "chars")


def running(digest: str, window: Window) -> Column:
    """The digest of all turns up to here; as each turn's digest holds its place, their combination keeps the order."""
    return F.bit_xor(digest).over(window)


def without(whole: str, part: str) -> Column:
    return F.col(whole).bitwiseXOR(F.col(part))


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, in order and joined by commas; ids stream through, none are held."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node = state = None
        schema = pa.schema([("depth", pa.int64()), ("one", pa.int64()), ("two", pa.int64()), ("ends_sha256", pa.string())])
        for batch in batches:
            done = []
            for *key, conv_id in zip(*(batch[name].to_pylist() for name in (*NODE, "conv_id"))):
                if key == node:
                    state.update(b",%d" % conv_id)
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = key, hashlib.sha256(b"%d" % conv_id)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, state.hexdigest())))], schema)

    ordered = ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ordered.mapInArrow(run, "depth long, one long, two long, ends_sha256 string")


def merged(steps: DataFrame, *measures: Column) -> DataFrame:
    """One row for each node: the blocks' turns that are alone as they stand, the others grouped by their digests."""
    names = [F.col(c) for c in steps.columns if c not in ("block", "alone")]
    grouped = steps.where("NOT alone").groupBy(*NODE).agg(*measures)
    return grouped.unionByName(steps.where("alone").select(*names).select(*grouped.columns))


def trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row for each distinct sequence of first turns, from the textless root (depth 0) down.

    ``turns`` has conv_id, turn, role and text; turns follow their numbers, null first, and those with one number stand
    in an order fixed by their content. A null role or text counts as empty, a row without conv_id is left out, and
    further columns are ignored. ``conversations`` may list more ids, for conversations without turns. A node's members
    are the conversations that start with it.

    Returns conv_id (the smallest member) and depth, which together identify a node; parent_conv_id; n_convs (members);
    n_children; n_leaves (childless nodes below, or itself); saved_tokens (over the node and all below it: members but
    one, times the length of the last text); ends_sha256 (digest of the ids of members that end here). Without any
    conversation there is no node.
    """
    turns = stored(numbered(turns).withColumn("block", F.floor((F.col("depth") - 1) / block)))
    blocks = turns.groupBy("conv_id", "block").agg(F.bit_xor("one").alias("own_one"), F.bit_xor("two").alias("own_two"), F.count("*").alias("size"))
    so_far = Window.partitionBy("conv_id").orderBy("block")
    blocks = blocks.withColumns({"one": running("own_one", so_far), "two": running("own_two", so_far)})
    blocks = stored(blocks.withColumns({"from_one": without("one", "own_one"), "from_two": without("two", "own_two")}))

    # Equal conversations go on as one, with the smallest id.
    last = F.max_by(F.struct("one", "two"), "block")
    ends = blocks.groupBy("conv_id").agg(F.sum("size").alias("depth"), last.alias("last")).select("conv_id", "depth", "last.*")
    if conversations is not None:
        ends = conversations.where("conv_id IS NOT NULL").select("conv_id").unionByName(ends.select("conv_id")).distinct().join(ends, "conv_id", "left")
    ends = stored(ends.select("conv_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in NODE)))
    classes = stored(ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")))
    blocks = stored(blocks.join(classes.select("conv_id", "n_convs"), "conv_id"))

    # Equal blocks after equal starts go on as one too. First blocks nearly always have siblings, so nobody looks.
    same = ["block", "one", "two"]
    shared = stored(blocks.groupBy(*same).agg(*(F.min(c).alias(c) for c in ("conv_id", "from_one", "from_two")), F.sum("n_convs").alias("n_convs")))
    siblings = shared.where("block > 0").groupBy("block", "from_one", "from_two").agg((F.count("*") == 1).alias("alone"))
    shared = shared.drop("one", "two").join(siblings, ["block", "from_one", "from_two"], "left")

    inside = Window.partitionBy("conv_id", "block").orderBy("depth")
    steps = turns.withColumnsRenamed({"one": "own_one", "two": "own_two"}).join(shared, ["conv_id", "block"])
    steps = steps.withColumns({"one": running("own_one", inside).bitwiseXOR(F.col("from_one")), "two": running("own_two", inside).bitwiseXOR(F.col("from_two"))})
    steps = stored(steps.select(
        "conv_id", "block", F.coalesce("alone", F.lit(False)).alias("alone"), *NODE, without("one", "own_one").alias("up_one"), without("two", "own_two").alias("up_two"), "chars", "n_convs"
    ))

    nodes = merged(steps, *(F.min(c).alias(c) for c in ("conv_id", "up_one", "up_two", "chars")), F.sum("n_convs").alias("n_convs"))
    zero = lambda *names: [F.lit(0).cast("long").alias(c) for c in names]
    root = classes.agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")).where("conv_id IS NOT NULL")
    nodes = stored(nodes.unionByName(root.select(*zero(*NODE, "up_one", "up_two", "chars"), "conv_id", "n_convs")))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_one").alias("one"), F.col("up_two").alias("two"))
    nodes = nodes.join(children.agg(F.count("*").alias("n_children")), NODE, "left").fillna(0, ["n_children"])
    nodes = stored(nodes.withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")))

    # A conversation is the smallest member of one stretch of its nodes, down to some depth. So what is saved below a
    # node is what its members' stretches save, less what the node's own stretch saves above it.
    stretches = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    stretches = stored(stretches)
    sums = [F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves")]
    below = blocks.join(stretches, "conv_id").groupBy(*same).agg(F.min("conv_id").alias("conv_id"), *sums).drop("one", "two")
    below = merged(steps.select("conv_id", "block", "alone", *NODE).join(below, ["conv_id", "block"]).drop("conv_id"), *sums)
    below = below.unionByName(stretches.agg(*sums).select(*zero(*NODE), "saved", "leaves")).withColumnRenamed("saved", "saved_below")

    above = with_running_sum(nodes, "conv_id", F.floor(F.col("depth") / PART), [F.col("depth")], F.col("saved"), "saved_above")
    found = above.join(below, NODE, "left").join(id_digests(ends), NODE, "left")
    found = stored(found.select(
        "conv_id", "depth", "up_one", "up_two", "n_convs", "n_children", F.coalesce("leaves", F.lit(0)).alias("n_leaves"),
        (F.coalesce("saved_below", F.lit(0)) - F.col("saved_above")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    ))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("one").alias("up_one"), F.col("two").alias("up_two"), F.col("conv_id").alias("parent_conv_id"))
    smallest = nodes.where("depth = 0").select("conv_id").first()  # one row at most; nodes below the root need no join
    top = found.where("depth <= 1").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(smallest and smallest[0])).cast("long"))
    deeper = found.where("depth > 1").join(parents, ["depth", "up_one", "up_two"])
    return top.unionByName(deeper).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")

