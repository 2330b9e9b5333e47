"""Document frequencies of terms."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonescale.llm.arrays import distinct_in_groups, count_keys
from tonescale.llm.expressions import or_empty
from tonescale.llm.runtime import limit_batch_bytes
from tonescale.llm.words import terms


def document_frequencies(documents: DataFrame) -> DataFrame:
    """Return `(term, n_docs)`: each term's hash and the number of rows whose text contains it."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_batches = (
            distinct_in_groups(*terms(batch["text"]))[0]
            for batch in limit_batch_bytes(batches)
        )
        for hashes, counts in count_keys(term_batches):
            yield pa.record_batch({"term": hashes.view(np.int64), "n_docs": counts})

    partial_counts = documents.select(or_empty("text").alias("text")).mapInArrow(
        count_terms, "term long, n_docs long"
    )
    return partial_counts.groupBy("term").agg(F.sum("n_docs").alias("n_docs"))
