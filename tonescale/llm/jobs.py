"""Jobs that each apply one operator to the corpus tables in a data directory and report per-document results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tonescale.execution import create_scratch_dir, repartition_if_small
from tonescale.llm.archives import read_archives
from tonescale.llm.decontamination import find_leaks
from tonescale.llm.expressions import or_empty
from tonescale.llm.jaccard_join import JaccardJoin
from tonescale.llm.language import fit_languages
from tonescale.llm.line_dedup import dedup_lines
from tonescale.llm.packing import pack_documents
from tonescale.llm.pii import fit_span_model
from tonescale.llm.revisits import resolve_revisits
from tonescale.llm.sharding import shuffle_into_shards, write_shards
from tonescale.llm.tables import held_out, read_table
from tonescale.llm.toxicity import fit_toxicity


def restored_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore pages stored only as "not modified" revisit records in the WARC files under `crawl`."""
    return resolve_revisits(read_archives(spark, f"{data_dir}/crawl"))


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines across documents, and report total and dropped line counts and the remaining text's hash."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "document.doc_id",
        "n_lines",
        "n_dropped",
        sha2("kept_text", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a toxicity model trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        documents, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    score = model.score("text").alias("score")
    scored = repartition_if_small(documents).select(
        "doc_id", held_out().alias("held_out"), score
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents in random order to eight shards of equal row counts, and list the written rows.

    Without an `output_dir`, the shards go to a scratch directory that is removed when the application ends.
    """
    path = f"{output_dir or create_scratch_dir(spark, 'shuffled')}/shards"
    return write_shards(
        shuffle_into_shards(read_table(spark, data_dir, "documents"), 8), path
    ).select(
        "doc_id",
        (octet_length(or_empty("text")).cast("long") + 1).alias("size"),
        crc32(or_empty("text")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as `kind:start:end`, with per-kind counts and a hash of its base spans."""
    documents = read_table(spark, data_dir, "documents")
    tagged = documents.select(
        "doc_id", fit_span_model(documents).spans("text").alias("spans")
    )
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return tagged.select(
        "doc_id",
        *map(count_base_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences, and list the segments with a checksum of their token ids."""
    segments = pack_documents(read_table(spark, data_dir, "documents"))
    return segments.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the held-out documents."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_languages(documents.filter(~held_out()))
    predictions = model.judge(
        repartition_if_small(documents).select("doc_id", "text"), keep=["doc_id"]
    )
    return predictions.select("document.doc_id", "verdict").select(
        "doc_id",
        held_out().alias("held_out"),
        col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        "verdict.bits",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.75 on five-word shingles."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, and report the item with the highest coverage in each."""
    leaks_df = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    top_leak = get("leaks", 0)
    return leaks_df.select(
        "document.doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        top_leak["item_id"].alias("item_id"),
        coalesce(top_leak["coverage"], lit(0.0)).alias("coverage"),
        coalesce(array_size(top_leak["tiles"]), lit(0)).cast("long").alias("n_tiles"),
    )


JOBS = {
    job.__name__: job
    for job in (
        restored_pages,
        language_predictions,
        shared_line_removal,
        near_duplicate_groups,
        benchmark_contamination,
        toxicity_scores,
        personal_data_spans,
        shuffled_shards,
        packed_sequences,
    )
}
