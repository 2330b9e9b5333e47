"""CSV validation: report which records fail the completeness check, and why."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, count_if, size, when

from tonescale.functions.labels import class_name
from tonescale.operators.corpus import REVIEW_FIELDS
from tonescale.sources.review_csv import CsvDialect, parse_lines


def validate_lines(lines: DataFrame, dialect: CsvDialect = CsvDialect()) -> DataFrame:
    """Parse `(file_id, line_no, line)` rows, adding `is_record` and the names of the `null_fields`.

    The header (each file's first line) and blank lines are not records.
    """
    null_fields = (when(col(field).isNull(), field) for field in REVIEW_FIELDS)
    return parse_lines(lines, dialect).withColumns(
        {
            "is_record": ~col("line_no").eqNullSafe(1)
            & col("line").rlike(r"[^\x00-\x20]"),
            "null_fields": array_compact(array(*null_fields)),
        }
    )


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the raw lines of incomplete records, with their file, line number and null fields."""
    rejected = validated.filter(col("is_record") & (size("null_fields") > 0))
    return rejected.select("file_id", "line_no", "line", "null_fields")


def reject_counts(validated: DataFrame) -> DataFrame:
    """Count each file's records: total, complete, missing each field, and complete with an unknown sentiment."""
    is_record = col("is_record")
    is_complete = is_record & (size("null_fields") == 0)
    return validated.groupBy("file_id").agg(
        count_if(is_record).alias("n_records"),
        count_if(is_complete).alias("n_complete"),
        *(
            count_if(is_record & col(field).isNull()).alias(f"n_no_{field}")
            for field in REVIEW_FIELDS
        ),
        count_if(is_complete & class_name(col("sentiment")).isNull()).alias(
            "n_odd_code"
        ),
    )
