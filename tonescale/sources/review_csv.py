"""Read and write review CSV files with sentiment, title and text columns.

The application's own files have a header and one record per line, and escape quotes with a
backslash. Supplier exports have no header, escape quotes by doubling and may contain multiline fields.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    regexp_extract,
    regexp_replace,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tonescale.sources.tables import create_file_stream_reader

REVIEW_SCHEMA = "sentiment int, title string, text string"
HEADER = ("Sentiment", "Title", "Text")

_INTEGER_PATTERN = "[+-]?[0-9]++"
# Regex for the contents of a quoted field, keyed by escape character.
_QUOTED_CONTENT_PATTERNS = {"\\": r'(?:[^"\\]++|\\.?)*+', '"': r'(?:[^"]++|"")*+'}
# Only Spark's parser can find multiline record boundaries, so its `maxColumns` must cover every field.
_MULTI_LINE_FIELDS = 1 << 17


@dataclass(frozen=True)
class CsvDialect:
    """CSV format options: the quote escape character, multiline fields and the header row.

    A `multi_line` file is not splittable, so each file is read by a single task.
    """

    escape: str = "\\"
    multi_line: bool = False
    header: bool = True

    def __post_init__(self) -> None:
        if self.escape not in _QUOTED_CONTENT_PATTERNS:
            raise ValueError(
                "The escape character must be a backslash or a double quote."
            )


EXPORT_DIALECT = CsvDialect(escape='"', multi_line=True, header=False)


def read_reviews(
    spark: SparkSession, path: str | list[str], dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Read all records under `path`. Malformed, empty and missing fields are null; extra fields are ignored."""
    return _records(spark.read, path, dialect)


def stream_reviews(
    spark: SparkSession, path: str, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Stream records from files arriving under `path`, parsed as in `read_reviews`."""
    return _records(create_file_stream_reader(spark, REVIEW_SCHEMA), path, dialect)


def read_lines(
    spark: SparkSession, path: str, dialect: CsvDialect = CsvDialect()
) -> DataFrame:
    """Read the raw `line` of each record that `read_reviews` returns, with the source path as `file_id`.

    `line_no` is null because files are read as independent input splits.
    """
    if dialect.multi_line:
        raise ValueError("Records that span lines cannot be read line by line.")
    lines_df = _load_raw_lines(spark.read, path, dialect)
    return lines_df.selectExpr(
        "_metadata.file_path AS file_id", "bigint(NULL) AS line_no", "line"
    )


def parse_lines(lines_df: DataFrame, dialect: CsvDialect = CsvDialect()) -> DataFrame:
    """Parse the `line` column and add `sentiment`, `title` and `text` columns.

    Only the first three fields are passed to the parser, so no line exceeds its column limit. A last field
    truncated right after its opening quote is also dropped, as the parser would return a literal quote.
    """
    field_pattern = f'(?:"{_QUOTED_CONTENT_PATTERNS[dialect.escape]})?+[^,]*+'
    leading_fields = regexp_extract(
        "line", rf'(?s)^{field_pattern}(?:,(?!"\z){field_pattern}){{0,2}}', 0
    )
    record = from_csv(
        leading_fields, REVIEW_SCHEMA, {"mode": "PERMISSIVE", "escape": dialect.escape}
    )
    is_plain_integer = col("line").rlike(
        rf'^(?:{_INTEGER_PATTERN}(?:,|\z)|"{_INTEGER_PATTERN}(?:",|"?\z))'
    )
    # Use a generator (`inline`) to parse each line once; a plain struct is reparsed for every filter on it.
    parsed_df = lines_df.select("*", inline(array(record)))
    return parsed_df.withColumn("sentiment", when(is_plain_integer, col("sentiment")))


def write_reviews(reviews_df: DataFrame, path: str) -> None:
    """Overwrite `path` with CSV files for `read_reviews`. Line breaks become spaces; other text is preserved."""
    output_df = reviews_df.select(
        "sentiment", _replace_line_breaks("title"), _replace_line_breaks("text")
    ).toDF(*HEADER)
    output_df.write.mode("overwrite").csv(
        path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def _records(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    dialect: CsvDialect,
) -> DataFrame:
    if not dialect.multi_line:
        return parse_lines(_load_raw_lines(reader, path, dialect), dialect).drop("line")
    reader = reader.schema("sentiment string, title string, text string").options(
        header=dialect.header,
        recursiveFileLookup=True,
        mode="PERMISSIVE",
        maxColumns=_MULTI_LINE_FIELDS,
    )
    # Set `lineSep` explicitly, since auto-detection may pick a carriage return from inside a field.
    raw_df = reader.csv(path, escape=dialect.escape, multiLine=True, lineSep="\n")
    return raw_df.withColumn(
        "sentiment",
        regexp_extract("sentiment", rf"^{_INTEGER_PATTERN}\z", 0).try_cast("int"),
    )


def _load_raw_lines(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    dialect: CsvDialect,
) -> DataFrame:
    # Use the CSV reader because the text reader cannot skip headers. Lines never contain a carriage
    # return, so using it as the delimiter reads each line as a single field.
    reader = reader.schema("line string").options(
        header=dialect.header, recursiveFileLookup=True
    )
    return reader.csv(path, sep="\r", quote="")


def _replace_line_breaks(col_name: str) -> Column:
    return regexp_replace(col_name, "\r\n|[\r\n]", " ")
