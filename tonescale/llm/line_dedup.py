"""Line-level deduplication of boilerplate such as menus and footers, using only built-in Spark functions."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    lower,
    md5,
    octet_length,
    percentile_approx,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    unhex,
    when,
    xxhash64,
)

from tonescale.execution import create_scratch_dir
from tonescale.llm.expressions import let, or_empty
from tonescale.llm.line_runs import LineRunStore
from tonescale.llm.runtime import stored

MIN_CHARS = 40
MIN_DOCS = 5


def dedup_lines(
    documents: DataFrame,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    batches: int = 5,
) -> DataFrame:
    """Drop lines shared by at least `min_docs` documents, keeping them only in the one with the largest `doc_id`.

    Documents are added to a new `LineRunStore` in `batches` ranges of descending id. The result, described in
    `strip_duplicate_lines`, does not depend on the number of batches. To deduplicate incrementally, reuse the
    store and `add` the `line_keys` of each new batch before stripping its duplicates.
    """
    spark = documents.sparkSession
    keys = stored(line_keys(documents, min_chars), "line-keys")
    store = LineRunStore(spark, create_scratch_dir(spark, "line-runs"))
    for batch_id, batch_filter in enumerate(_descending_range_filters(keys, batches)):
        store.add(batch_id, keys.filter(batch_filter))
    return strip_duplicate_lines(documents, keys, store, min_docs)


def line_keys(documents: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return `(doc_id, text_hash, line_no, key)` for each line with at least `min_chars` code points once trimmed.

    `key` is a 128-bit hash of the line after trimming ASCII whitespace and lower-casing A-Z.
    """
    lines = documents.select(
        "doc_id", xxhash64("text").alias("text_hash"), "text"
    ).select(
        "doc_id", "text_hash", posexplode(_split_lines("text")).alias("line_no", "line")
    )
    line = col("line")
    trimmed = lines.withColumn("line", btrim(line, lit(string.whitespace)))
    # lower is much faster than translate, but would also lower-case non-ASCII letters.
    lowercased = when(octet_length(line) == length(line), lower(line)).otherwise(
        translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    return (
        trimmed.filter(length(line) >= min_chars)
        .withColumn("key", unhex(md5(lowercased)))
        .drop("line")
    )


def strip_duplicate_lines(
    documents: DataFrame, keys: DataFrame, store: LineRunStore, min_docs: int = MIN_DOCS
) -> DataFrame:
    """Drop the lines in `keys` that `store` counts in at least `min_docs` documents, except from their `keeper`.

    Returns one row per input row: `document`, a struct of all its columns, then `kept_text`, `n_lines` and
    `n_dropped`. A null or empty text counts as one empty line. A line's `keeper` document retains every
    occurrence of it. Rows with the same `doc_id` count as one document, as do all rows with a null `doc_id`,
    which rank lowest. Empty input produces empty output.
    """
    duplicates = keys.join(store.shared_keys(min_docs), "key").filter(
        ~col("doc_id").eqNullSafe(col("keeper"))
    )
    lines_to_drop = stored(
        duplicates.groupBy("doc_id", "text_hash").agg(
            collect_set("line_no").alias("dropped")
        ),
        "drops",
    )

    join_condition = col("document.doc_id").eqNullSafe(col("doc_id")) & (
        xxhash64("document.text") == col("text_hash")
    )
    joined = documents.select(struct("*").alias("document")).join(
        lines_to_drop, join_condition, "left"
    )

    def rebuild_text(lines: Column) -> Column:
        kept_line_nos = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(
            transform(kept_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    unchanged_text = when(col("dropped").isNull(), or_empty("document.text"))
    return joined.select(
        "document",
        unchanged_text.otherwise(
            let(_split_lines("document.text"), rebuild_text)
        ).alias("kept_text"),
        size(_split_lines("document.text")).cast("long").alias("n_lines"),
        coalesce(array_size("dropped"), lit(0)).cast("long").alias("n_dropped"),
    )


def _split_lines(text: str) -> Column:
    return split(or_empty(text), "\n")


def _descending_range_filters(keys: DataFrame, n_ranges: int) -> list[Column]:
    """Return filters that split the rows into at most `n_ranges` balanced `doc_id` ranges, descending, nulls last."""
    quantiles = percentile_approx("doc_id", [i / n_ranges for i in range(n_ranges)])
    bounds = sorted(set((keys.select(quantiles).first()[0] or [])[1:]), reverse=True)
    doc_id = col("doc_id")
    conditions = []
    remaining = lit(True)
    for bound in bounds:
        conditions.append(remaining & (doc_id > bound))
        remaining = doc_id <= bound
    return [*conditions, remaining | doc_id.isNull()]
