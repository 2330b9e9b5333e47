"""Split plain or gzipped WARC files into records."""

import itertools
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tonescale.llm.runtime import setting, stored

_WARC_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"\ncontent-length:[ \t]*([0-9]{1,18})[ \t]*(?:\r|\Z)", re.IGNORECASE
)
_RECORDS_PER_BATCH = 128
# Used as both the maximum partition size and the file open cost, to force one task per file.
_WHOLE_FILE_SPLIT_BYTES = str(1 << 40)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under `path` into a scratch table of `(file, record)` with each record's raw bytes.

    A payload may itself look like an archive, so only `Content-Length` identifies where a record ends. Each
    file is therefore streamed by a single task, which holds one batch of records in memory at a time. This
    works well because crawlers roll over files at about 1 GB.

    A truncated record extends to the end of its file, and one without a valid length extends to the next
    `WARC/`. Bytes between records are skipped, and an empty file produces no rows.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["file"].to_pylist(), batch["piece"])
        )
        for file, file_rows in itertools.groupby(rows, lambda row: row[0]):
            records = _records(chunk.as_py() for _, chunk in file_rows)
            for record_batch in itertools.batched(records, _RECORDS_PER_BATCH):
                yield pa.record_batch(
                    {"file": [file] * len(record_batch), "record": list(record_batch)}
                )

    chunks_df = spark.read.text(
        path, lineSep=_WARC_MAGIC.decode(), recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("file"),
        col("value").cast("binary").alias("piece"),
    )
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", _WHOLE_FILE_SPLIT_BYTES),
        setting(spark, "spark.sql.files.openCostInBytes", _WHOLE_FILE_SPLIT_BYTES),
    ):
        return stored(
            chunks_df.mapInArrow(extract_records, "file string, record binary"),
            "records",
        )


def _records(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Reassemble records from the chunks of a file that was split on the `WARC/` delimiter."""
    record, record_size = bytearray(), None
    for chunk in itertools.islice(chunks, 1, None):
        search_start = len(record)
        record += _WARC_MAGIC + chunk
        if (
            record_size is None
            and (header_size := record.find(_BLANK_LINE, search_start)) >= 0
        ):
            length_match = _CONTENT_LENGTH_PATTERN.search(record, 0, header_size)
            record_size = (
                header_size + len(_BLANK_LINE) + int(length_match[1])
                if length_match
                else len(record)
            )
        if record_size is not None and record_size <= len(record):
            yield bytes(record[:record_size])
            record, record_size = bytearray(), None
    if record:
        yield bytes(record)
