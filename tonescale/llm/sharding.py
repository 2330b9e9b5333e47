"""A seeded two-pass external shuffle into equally long shards, with built-in functions only.

The first pass scatters the records into buckets by a seeded hash. The second shuffles each bucket by
Fisher-Yates. Laid end to end, the buckets are a uniformly random order of all records.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat,
    count,
    explode,
    get,
    least,
    lit,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tonescale.llm.expressions import apply_doubling_steps, let, or_empty
from tonescale.llm.runtime import stored

# What a record adds to a bucket's memory besides its text, mostly for the shuffle's arrays.
_ROW_BYTES = 512
# Up to this many repeats of a row may share a bucket.
_MAX_UNSALTED_DUPLICATES = 16
_COPIES_PER_BLOCK = 1024


def shuffle_into_shards(
    documents: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = 64 << 20
) -> DataFrame:
    """Add or replace the columns `shard` and `slot`, the place in that shard from 0.

    The shards' row counts are at most one apart. A row's place depends on the rows' `doc_id` and `text`, on
    `seed` and on `bucket_bytes`, the memory of one task, but not on partitioning. Nulls hash like any value.
    Each repeat of a row gets a slot of its own, and rows that differ only in other columns may trade places.
    With fewer rows than shards, some shards are empty.
    """
    columns = documents.drop("shard", "slot")
    size = octet_length(or_empty("text")).cast("long") + _ROW_BYTES
    records = columns.select(
        xxhash64(lit(seed), "doc_id", "text").alias("ticket"),
        size.alias("size"),
        struct("*").alias("record"),
    )
    records, tickets = _salt_duplicates(records)
    n_rows, n_bytes = tickets.select(F.sum("n"), F.sum("size")).first()
    buckets = max(1, math.ceil((n_bytes or 0) / bucket_bytes))
    bucket = pmod("ticket", lit(buckets)).cast("int").alias("bucket")

    counts = tickets.groupBy(bucket).agg(F.sum("n").alias("n"))
    counts = counts.withColumn(
        "rows_before", F.sum("n").over(Window.orderBy("bucket")) - col("n")
    )
    orders = counts.repartitionById(buckets, "bucket").withColumn(
        "places", fisher_yates(col("n").cast("int"), xxhash64(lit(seed), "bucket"))
    )
    scattered = records.withColumn("bucket", bucket).repartitionById(buckets, "bucket")
    arrival = (
        row_number().over(
            Window.partitionBy("bucket").orderBy("record.doc_id", "ticket")
        )
        - 1
    )
    placed = scattered.withColumn("arrival", arrival).join(
        orders.hint("merge"), "bucket"
    )
    position = col("rows_before") + col("places")[col("arrival")]
    shard, slot = _assign_shard_and_slot(col("position"), n_rows or 0, shards)
    return placed.select("record", position.alias("position")).select(
        "record.*", shard.alias("shard"), slot.alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write the result of `shuffle_into_shards` to the new folder `path`, and return it as stored.

    Each shard gets a folder. Read in the order of their names, its files give its rows in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def swap_index(step: Column, seed: Column) -> Column:
    """The place from 0 to `step` with which Fisher-Yates swaps place `step`."""
    return pmod(xxhash64(seed, step), step + 1).cast("int")


def fisher_yates(n: Column, seed: Column) -> Column:
    """Where each of `n` cards lies after the swaps of steps 0 to n - 1 with their `swap_partner`s.

    SQL cannot swap within an array without copying it, so the cards are traced instead. Step i lays card i
    at its partner's place. A card stays there until a later step k picks that place, which moves it to
    place k, and so on. Each such stay points to the next, and doubling the pointers finds the last.
    """
    steps = sequence(lit(0), n - 1)

    def stay(place: Column, number: Column) -> Column:
        return struct(place.alias("place"), number.alias("number"))

    # Stay k is that of the card moved to place k, and stay n + i is the first of card i.
    moved = transform(steps, lambda k: stay(k, k))
    laid = transform(steps, lambda i: stay(swap_index(i, seed), n + i))

    def link(by_place: Column) -> Column:
        def with_next(current: Column, at: Column) -> Column:
            follower = get(by_place, at + 1)
            displaced = when(
                follower["place"] == current["place"], follower["number"] - n
            )
            return struct(
                current["number"].alias("number"),
                displaced.otherwise(current["number"]).alias("next"),
                current["place"].alias("place"),
            )

        return sort_array(transform(by_place, with_next))

    def final_places(stays: Column) -> Column:
        last = apply_doubling_steps(
            stays["next"],
            lambda ahead, _: transform(ahead, lambda number: ahead[number]),
        )
        return transform(F.slice(last, n + 1, n), lambda number: stays[number]["place"])

    return let(let(sort_array(concat(moved, laid)), link), final_places)


def _salt_duplicates(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give each repeat of a much-repeated row its own ticket. Also returns `(ticket, n, size)` totals."""

    def totals(frame: DataFrame) -> DataFrame:
        sums = frame.groupBy("ticket").agg(
            count("*").alias("n"), F.sum("size").alias("size")
        )
        return stored(sums, "tickets")

    tickets = totals(records)
    if tickets.filter(col("n") > _MAX_UNSALTED_DUPLICATES).isEmpty():
        return records, tickets
    piles = stored(
        tickets.filter(col("n") > _MAX_UNSALTED_DUPLICATES).select("ticket"), "piles"
    )
    piled = stored(
        records.join(piles, "ticket").groupBy(*records.columns).count(), "piled"
    )
    first, last = col("first"), col("count") - 1
    blocks = piled.withColumn(
        "first", explode(sequence(lit(0), last, lit(_COPIES_PER_BLOCK)))
    )
    copies = blocks.repartition("ticket", "first").withColumn(
        "copy", explode(sequence(first, least(first + _COPIES_PER_BLOCK - 1, last)))
    )
    spread = copies.select(
        xxhash64("ticket", to_json("record"), "copy").alias("ticket"), "size", "record"
    )
    single = records.join(piles, "ticket", "left_anti")
    return single.union(spread), tickets.filter(
        col("n") <= _MAX_UNSALTED_DUPLICATES
    ).union(totals(spread))


def _assign_shard_and_slot(
    position: Column, n_rows: int, shards: int
) -> tuple[Column, Column]:
    """The shard and slot of a position, where shard s begins at ceil(s * n_rows / shards)."""
    shard = call_function("div", position * shards, lit(max(1, n_rows)))
    return shard.cast("int"), position - call_function(
        "div", shard * n_rows + shards - 1, lit(shards)
    )
