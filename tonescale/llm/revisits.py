"""Resolve a crawl's "304 Not Modified" revisit records into full responses.

Validators and headers follow the HTTP caching rules for freshening a stored response (RFC 9111,
sections 3.2 and 4.3.4).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    last,
    lit,
    lower,
    spark_partition_id,
    split,
    struct,
    when,
    xxhash64,
)

from tonescale.llm.expressions import let
from tonescale.llm.runtime import stored
from tonescale.llm.warc import canonicalize_url, header, parse_record

# Headers that a 304 must not update: they describe the stored payload or are hop-by-hop.
NON_UPDATABLE_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)
# The join key's type after materialization. A nullability mismatch would cause a cast and an extra shuffle.
_RESPONSE_KEY_TYPE = "struct<warc_date: timestamp, record_id: string, hash: bigint>"


def resolve_revisits(records: DataFrame, column: str = "record") -> DataFrame:
    """Return one row per not-modified revisit among the binary WARC records in `column`.

    Each revisit is matched to its original: the latest complete 200 response for the same canonical URL with
    a strictly earlier date, with ties broken by highest record id. The output has the revisit's `record_id`,
    `url` and `warc_date`, the `original_id` and `original_date`, and an `outcome`:

    - `resolved`: the validators match, or neither record has any. The merged `headers` and the original's
      `payload` are set only for this outcome.
    - `changed`: the ETags differ or, if either record has no ETag, the Last-Modified dates differ.
    - `unverified`: validators are present, but the records have no validator type in common.
    - `no_original`: there is no matching response, or the revisit's URL or date is missing or invalid.

    Null, malformed and unrelated records are ignored, as are other columns. Duplicate responses are
    deduplicated, while duplicate revisits produce duplicate rows. Empty input produces empty output.
    Payloads are shuffled once.
    """
    record = col(column).cast("binary")
    parsed = records.select(record.alias("record")).withColumns(
        parse_record(col("record"))
    )
    # Record ids should be unique, but crawls do not guarantee it, so the key includes a content hash.
    parsed = parsed.withColumn(
        "key",
        struct("warc_date", "record_id", xxhash64("record")).cast(_RESPONSE_KEY_TYPE),
    )
    is_response = (
        (col("warc_type") == "response") & (col("status") == 200) & col("is_whole")
    )
    is_revisit = (col("warc_type") == "revisit") & (
        col("profile").endswith("/server-not-modified") | (col("status") == 304)
    )
    events = parsed.filter(is_response | is_revisit).select(
        canonicalize_url(col("target_uri")).alias("url"),
        "key",
        (col("warc_type") == "response").alias("is_response"),
        when(col("warc_type") == "revisit", col("headers")).alias("fresh"),
    )
    revisits, carryover = _as_of_join(stored(events, "crawl-events"))
    responses = parsed.filter(col("warc_type") == "response").select(
        col("key").alias("original"), col("headers").alias("kept"), "payload"
    )
    joined = revisits.join(
        _replicate_responses(responses, carryover), ["original", "lane"], "left"
    )

    classified = joined.withColumn(
        "outcome", _classify_revisit(col("kept"), col("fresh"))
    )
    is_resolved = col("outcome") == "resolved"
    return classified.select(
        "key.record_id",
        "url",
        "key.warc_date",
        col("original.record_id").alias("original_id"),
        col("original.warc_date").alias("original_date"),
        "outcome",
        when(is_resolved, merge_headers(col("kept"), col("fresh"))).alias("headers"),
        when(is_resolved, col("payload")).alias("payload"),
    )


def merge_headers(old_headers: Column, new_headers: Column) -> Column:
    """Upsert the updatable `new_headers` into `old_headers`, replacing all values of each matching name."""
    connection_options = split(
        lower(coalesce(header(new_headers, "connection"), lit(""))), r"\s*,\s*"
    )

    def filter_updatable(options: Column) -> Column:
        return F.filter(
            new_headers,
            lambda new: ~new["name"].isin(*NON_UPDATABLE_HEADERS)
            & ~array_contains(options, new["name"]),
        )

    def apply_updates(updates: Column) -> Column:
        return concat(
            F.filter(
                old_headers, lambda old: ~array_contains(updates["name"], old["name"])
            ),
            updates,
        )

    return let(let(connection_options, filter_updatable), apply_updates)


def _as_of_join(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Match each revisit to the key of its `original`, without sorting a URL's full history in one task.

    Events are range-partitioned, with the partition id in `slice`. Only a partition's first URL can start in
    an earlier partition, so `carryover`, that URL's latest response from earlier partitions, has at most one
    row per partition. Revisits that use it get their partition id as a salt (`lane`), which avoids skew from
    heavily revisited responses in the next join.

    Returns `(revisits, carryover)`.
    """
    # On equal timestamps revisits sort before responses, because the original must be strictly earlier.
    sort_keys = ["key.warc_date", "is_response", "key"]
    range_partitioned = events.repartitionByRange("url", *sort_keys)
    partitioned = stored(
        range_partitioned.withColumn("slice", spark_partition_id()), "slices"
    )
    response_key = expr(
        "if(is_response AND url IS NOT NULL AND key.warc_date IS NOT NULL, key, NULL)"
    )

    prior_partitions = (
        Window.partitionBy("url")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest = partitioned.groupBy("url", "slice").agg(
        F.max(response_key).alias("latest")
    )
    prior_latest = latest.select(
        "url", "slice", F.max("latest").over(prior_partitions).alias("carried")
    )
    carryover = stored(prior_latest.dropna(), "carried")

    running_window = (
        Window.partitionBy("url", "slice")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    latest_in_partition = last(response_key, ignorenulls=True).over(running_window)
    matched = partitioned.withColumn("nearby", latest_in_partition).filter(
        ~col("is_response")
    )
    revisits = matched.join(broadcast(carryover), ["url", "slice"], "left").select(
        "url",
        "key",
        "fresh",
        coalesce("nearby", "carried").alias("original"),
        when(col("nearby").isNull(), col("slice")).otherwise(-1).alias("lane"),
    )
    return revisits, carryover


def _replicate_responses(responses: DataFrame, carryover: DataFrame) -> DataFrame:
    """Emit each distinct response once with salt (`lane`) -1, and once per partition it carries over into."""
    partition_ids = carryover.groupBy(col("carried").alias("original")).agg(
        collect_list("slice").alias("slices")
    )
    salts = array_append(coalesce("slices", array()), -1)
    replicated = responses.join(
        broadcast(partition_ids), "original", "left"
    ).withColumn("lane", explode(salts))
    row_number = F.row_number().over(
        Window.partitionBy("original", "lane").orderBy("lane")
    )
    return (
        replicated.drop("slices")
        .withColumn("repeat", row_number)
        .filter(col("repeat") == 1)
    )


def _classify_revisit(old_headers: Column, new_headers: Column) -> Column:
    def compare_validators(validators: Column) -> Column:
        old_etag, new_etag, old_date, new_date = (validators[i] for i in range(4))
        # A weak ETag validates a weak or strong ETag with the same value. A strong ETag requires an exact match.
        is_match = coalesce(
            new_etag.isin(old_etag, concat(lit("W/"), old_etag)), new_date == old_date
        )
        has_no_validators = coalesce(old_etag, new_etag, old_date, new_date).isNull()
        return (
            when(is_match | has_no_validators, "resolved")
            .when(~is_match, "changed")
            .otherwise("unverified")
        )

    validators = (
        header(headers, name)
        for name in ("etag", "last-modified")
        for headers in (old_headers, new_headers)
    )
    return when(old_headers.isNull(), "no_original").otherwise(
        let(array(*validators), compare_validators)
    )
