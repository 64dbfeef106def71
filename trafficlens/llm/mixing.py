"""Mix sources to target weights with a low-discrepancy schedule of equal-sized blocks.

Every source's documents are shuffled and laid end to end as a stream of words, which is cut into blocks.
Slot ``i`` of the mix looks up the golden-ratio point ``frac(i * 0.618...)`` in the cumulative weights, so
any stretch of slots holds the sources close to their shares. The r-th slot of a source takes its r-th block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.frames import spread_key, stored, with_running_sum

BLOCK_WORDS = 1024
#: The golden ratio's fraction of POINTS; odd, so that multiples run through every point before one returns.
GOLDEN = 1_327_217_885
POINTS = 1 << 31
CELLS = 4096
#: Parts that a source's documents or slots are cut into for running sums.
PARTS = 4096


def cycle(*weights: float) -> Column:
    """Weights that repeat along the sources' places, for ``mix``."""
    return F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))


def source_targets(sources: DataFrame, share: float, repeats: float) -> DataFrame:
    """Add ``target``: each source's part of ``share`` times all sizes, by weight.

    A target stops at ``repeats`` times the source's size; what is above goes to the others by weight, until
    none is above. Takes one row per source with ``size`` and ``weight``. An empty table gives an empty one.
    """
    limit, level, capped = F.col("size") * repeats, 0.0, -1
    total, free = sources.agg(F.sum("size") * share, F.sum("weight")).first()
    held = 0.0
    while total is not None and free:
        level = (total - held) / free
        above = limit <= F.col("weight") * level
        now, held, free = sources.agg(
            F.count(F.when(above, 1)), F.coalesce(F.sum(F.when(above, limit)), F.lit(0.0)), F.sum(F.when(~above, F.col("weight")))
        ).first()
        if now == capped:
            break
        capped = now
    return sources.withColumn("target", F.least(limit, F.col("weight") * level) if free else limit.cast("double"))


def mix(documents: DataFrame, weights: Column, share: float = 1.0, repeats: float = 2.0, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """Plan a mix of documents: the pieces in mixing order, and each source's size and target.

    ``documents`` has doc_id (unique), source (null is a source of its own) and size in words; further columns
    are ignored. ``weights`` is an expression over ``place``, the source's place by code point, from 0, null
    last. ``share`` is the mix's size as a part of all words, ``repeats`` how often a document may be taken.

    Pieces: position (order in the mix), source, block, doc_id, first_word, words. Documents without words
    give no piece. The order depends on ids alone, so a rerun gives the same mix.
    """
    documents = documents.select("doc_id", "source", "size")
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source, as many as have a weight
    sources = documents.groupBy("source").agg(F.sum("size").alias("size"))
    sources = sources.withColumn("place", F.row_number().over(by_name) - 1).withColumn("weight", weights.cast("double"))
    sources = stored(source_targets(stored(sources), share, repeats))

    wanted = F.round("target").cast("long")
    up_to = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    blocks = F.ceil(wanted / F.lit(block_words))
    spans = sources.select("place", blocks.alias("blocks"), F.sum(blocks).over(up_to).alias("upto"))
    slots = spans.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    point = lambda reached: F.floor(reached * F.lit(float(POINTS)) / max(1, slots))
    spans = spans.where("blocks > 0").select("place", point(F.col("upto") - F.col("blocks")).alias("low"), point(F.col("upto")).alias("high"))
    width = POINTS // CELLS
    spans = spans.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") / width), F.floor((F.col("high") - 1) / width))))

    schedule = documents.sparkSession.range(slots).select(F.col("id").alias("position"), (F.col("id") % POINTS * GOLDEN % POINTS).alias("point"))
    schedule = schedule.withColumn("cell", F.floor(F.col("point") / width)).join(spans, "cell").where("low <= point AND point < high")
    part = F.floor(F.col("position") * PARTS / max(1, slots))
    schedule = with_running_sum(schedule.select("position", "place"), "place", part, [F.col("position")], F.lit(1), "block")

    own = F.col("s.source").eqNullSafe(F.col("d.source"))
    laid = documents.alias("d").join(sources.withColumnRenamed("size", "source_size").alias("s"), own).where("size > 0 AND target > 0")
    laid = laid.select("doc_id", "d.source", "size", "place", "source_size", wanted.alias("wanted"), spread_key(F.col("doc_id")).alias("key"))
    laid = with_running_sum(laid, "place", F.floor(F.col("key") / (POINTS // PARTS)), [F.col("key"), F.col("doc_id")], F.col("size"), "start")
    # Past the stream's end the source starts again, up to its target.
    laid = laid.withColumn("round", F.explode(F.sequence(F.lit(0), F.floor((F.col("wanted") - 1) / F.col("source_size")))))
    laid = laid.withColumn("start", F.col("start") + F.col("round") * F.col("source_size")).where("start < wanted")
    end = F.least(F.col("start") + F.col("size"), F.col("wanted"))
    pieces = laid.withColumn("end", end).withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("end") - 1) / block_words))))
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    last = F.least(F.col("end"), (F.col("block") + 1) * block_words)
    pieces = pieces.select("place", "block", "source", "doc_id", (first - F.col("start")).alias("first_word"), (last - first).alias("words"))
    # The schedule can be a few slots short for a source; those blocks follow its end.
    late = slots * (F.col("place") + 1) + F.col("block")
    pieces = pieces.join(schedule, ["place", "block"], "left").withColumn("position", F.coalesce("position", late))
    return pieces.select("position", "source", "block", "doc_id", "first_word", "words"), sources
