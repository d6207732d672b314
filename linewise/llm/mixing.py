"""Mix document sources to target weights.

Every source's documents are shuffled, laid end to end and cut into blocks of equal word
counts. A low-discrepancy sequence decides which source each slot of the mix comes from:
van der Corput points fall into the cumulative weights of the sources, and the k-th slot
of a source takes its k-th block. Any stretch of the mix therefore holds the sources in
nearly their target proportions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.llm.store import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def running_total(df: DataFrame, group: str, bucket: str, order: list[str], value: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over the earlier rows of the same group.

    Rows are ordered by ``bucket``, then ``order``. Only one bucket of a group meets in a
    task, so a group may hold any share of the table. ``df`` is read twice.
    """
    parts = df.groupBy(group, bucket).agg(F.sum(value).alias("part"))
    earlier = Window.partitionBy(group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(group, bucket, F.coalesce(F.sum("part").over(earlier), F.lit(0)).alias("base"))
    inner = Window.partitionBy(group, bucket).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.join(parts, [group, bucket]).withColumn(
        "before", F.col("base") + F.coalesce(F.sum(value).over(inner), F.lit(0))).drop("base")


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """One row per source: ``source``, ``source_id``, ``source_size``, ``target``.

    The targets share ``share`` times all words by weight; sources in code-point order,
    null last, take the weights in turn. A target stops at ``most`` times its source and
    the excess goes to the others by weight. The windows see one row per source.
    """
    everything = Window.partitionBy(F.lit(1))
    by_need = everything.orderBy("need", "source_id")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = sizes.withColumn("source_id", F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_id") - 1) % len(weights) + 1)
    ranked = ranked.withColumn("weight", weight).withColumn("cap", most * F.col("source_size"))
    ranked = ranked.withColumn("need", F.col("cap") / F.col("weight"))
    filled = F.coalesce(F.sum("cap").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - filled) / open_weight
    ranked = ranked.withColumn("level", level).withColumn("capped", F.col("need") <= F.col("level") * (1 + 1e-12))
    final = F.max(F.when(~F.col("capped"), F.col("level"))).over(everything)
    return ranked.select("source", "source_id", "source_size",
                         F.when(F.col("capped"), F.col("cap")).otherwise(final * F.col("weight")).alias("target"))


def source_schedule(shares: DataFrame) -> DataFrame:
    """``(slot, source_id, turn)``: which source each slot draws from, and its how-manieth draw.

    ``shares`` holds ``source_id`` and its number of ``blocks``. There are more slots than
    blocks in all, so every source has at least as many turns as blocks.
    """
    totals = shares.agg(F.sum("blocks"), F.count("*")).first()
    blocks, sources = int(totals[0] or 0), int(totals[1])
    bits = max(1, blocks.bit_length())
    cell_bits = min(bits, (4 * sources).bit_length())
    spark = shares.sparkSession
    mirrored = F.conv(F.reverse(F.lpad(F.bin("slot"), bits, "0")), 2, 10).cast("bigint")
    slots = spark.range(1 << bits if blocks else 0).select(F.col("id").alias("slot")).withColumn("point", mirrored)
    slots = slots.withColumn("cell", F.shiftright("point", bits - cell_bits))
    upto = F.sum("blocks").over(Window.partitionBy(F.lit(1)).orderBy("source_id"))
    edges = shares.where("blocks > 0").withColumn("upto", upto.cast("decimal(19,0)")).select(
        "source_id", F.expr(f"(upto - blocks) * {1 << bits} div {max(blocks, 1)}").alias("low"),
        F.expr(f"upto * {1 << bits} div {max(blocks, 1)}").alias("high"))
    cells = F.sequence(F.shiftright("low", bits - cell_bits), F.shiftright(F.col("high") - 1, bits - cell_bits))
    drawn = slots.join(edges.select("*", F.explode(cells).alias("cell")), "cell").where("point >= low AND point < high")
    drawn = drawn.select("slot", "source_id", F.shiftright("slot", 16).alias("stretch"), F.lit(1).alias("one"))
    return running_total(drawn, "source_id", "stretch", ["slot"], "one").select(
        "slot", "source_id", F.col("before").alias("turn"))


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
    block_words: int = 8192, seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """The mix of ``documents(doc_id, text, source)`` and the sized documents.

    The mix has one row per piece: ``slot`` (order in the mix), ``row``, ``first_word``
    and ``words``. The second table has ``row``, ``doc_id``, ``size``, ``source_size`` and
    ``target`` for every document. Each source gives its target, rounded down to a word,
    by passing over its shuffled documents as often as needed; so a document is taken at
    most ``most`` times, rounded up. Null and empty texts have size 0 and no piece.
    Repeated ids keep their rows; null sources form a source. No rows give no mix.
    ``row`` is that of the documents if they have one, and a new number otherwise.
    """
    row = F.col("row") if "row" in documents.columns else F.monotonically_increasing_id()
    sized = stored(documents.select("doc_id", "source", word_count().alias("size"), row.alias("row")), "sized")
    targets = stored(source_targets(sized, weights, share, most), "targets")
    known = sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    known = stored(known.select("row", "doc_id", "size", "source_id", "source_size", "target")
                   .withColumn("order", F.xxhash64("doc_id", F.lit(seed)))
                   .withColumn("bucket", F.shiftrightunsigned("order", 52)), "known")

    placed = running_total(known, "source_id", "bucket", ["order", "doc_id", "size", "row"], "size")
    passes = F.sequence(F.lit(0), F.greatest(F.ceil(F.col("target") / F.col("source_size")) - 1, F.lit(0)))
    laid = placed.where("size > 0").select("*", F.explode(passes).alias("pass")).withColumn(
        "from", F.col("pass") * F.col("source_size") + F.col("before"))
    laid = laid.withColumn("to", F.least(F.col("from") + F.col("size"), F.floor("target"))).where("from < to")
    blocks = F.sequence(F.expr(f"`from` div {block_words}"), F.expr(f"(`to` - 1) div {block_words}"))
    cut = laid.select("*", F.explode(blocks).alias("turn"))
    first = F.greatest("from", F.col("turn") * block_words)
    pieces = cut.select("source_id", "turn", "row", (first - F.col("from")).alias("first_word"),
                        (F.least("to", (F.col("turn") + 1) * block_words) - first).alias("words"))

    shares = targets.select("source_id", F.ceil(F.floor("target") / block_words).alias("blocks"))
    schedule = source_schedule(shares)
    mix = pieces.join(schedule, ["source_id", "turn"]).select("slot", "row", "first_word", "words")
    return mix, known.select("row", "doc_id", "size", "source_size", "target")


def words_taken_by_row(documents: DataFrame, **settings) -> DataFrame:
    """Per ``row``: ``doc_id``, ``size``, ``source_size``, ``target``, the words ``taken`` by the mix and
    the ``first_slot`` that holds any of them, null if none does."""
    mix, known = mix_sources(documents, **settings)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return known.join(taken, "row", "left").select(
        "row", "doc_id", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"), "first_slot")


def words_taken(documents: DataFrame, **settings) -> DataFrame:
    """Per document: ``size``, ``source_size``, ``target``, the words ``taken`` by the mix and the ``first_slot``."""
    return words_taken_by_row(documents, **settings).drop("row")
