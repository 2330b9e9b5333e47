import csv
import io
import re
from collections import Counter

import pytest

from tests import odd_tables
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    write_review_files,
)
from tonescale.cli import main
from tonescale.operators.rejects import validate_lines
from tonescale.plans import ingestion
from tonescale.plans.common_sql import IS_COMPLETE, RECORDS_CTE
from tonescale.plans.exploration import balanced_sample
from tonescale.sources.review_csv import CsvDialect, read_lines, read_reviews
from tonescale.streaming.feeds import ingest_csv_files

# Synthetic CSV lines, most of them deliberately malformed.
EXPECTED_BY_LINE = {
    '2,ok,"x, y"': (2, "ok", "x, y"),
    '1,"","empty"': (1, None, "empty"),
    "z,bad,int": (None, "bad", "int"),
    " 1, padded , ": (None, " padded ", " "),
    "1,short": (1, "short", None),
    "3,odd,code,extra": (3, "odd", "code"),
    '2,t,"he said \\"no\\", then left"': (2, "t", 'he said "no", then left'),
    '2,t,"cut, off': (2, "t", "cut, off"),
    '2,t,"': (2, "t", None),
    "Sentiment,Title,Text": (None, "Title", "Text"),
    "1,many,commas" + ",x" * 140_000: (1, "many", "commas"),
    '2,t,"\\""': (2, "t", '"'),
    '2,t,"\\"': (2, "t", '"'),
    '2,four,"\\"",extra': (2, "four", '"'),
    '2,"': (2, None, None),
    "２,wide,digit": (None, "wide", "digit"),
    '"+2",quoted,code': (2, "quoted", "code"),
    "2147483648,too,large": (None, "too", "large"),
    '1,long,"' + 'a,\\"' * 50_000 + '"': (1, "long", 'a,"' * 50_000),
    '1,"line\u2028separator","\u0085"': (1, "line\u2028separator", "\u0085"),
}


def test_skips_header_and_parses_malformed_fields_as_null(spark, tmp_path):
    (tmp_path / "reviews.csv").write_text(
        "\n".join(["2,first,line", "", *EXPECTED_BY_LINE])
    )
    assert read_reviews(spark, str(tmp_path)).collect() == list(
        EXPECTED_BY_LINE.values()
    )


def test_streaming_and_audit_parsing_match_batch(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "reviews.csv").write_text("\n".join(["header", *EXPECTED_BY_LINE]))
    validated_df = validate_lines(read_lines(spark, str(landing_dir)))
    assert validated_df.select("sentiment", "title", "text").collect() == list(
        EXPECTED_BY_LINE.values()
    )
    ingest_csv_files(spark, str(landing_dir), str(tmp_path))
    complete_records = sorted(
        record for record in EXPECTED_BY_LINE.values() if None not in record
    )
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "records")))
        == complete_records
    )


@pytest.mark.parametrize(
    ("dialect", "content", "records"),
    [
        (
            CsvDialect(escape='"'),
            'S,T,T\n2,"a ""b"", c","d\\"\n1,t,""""',
            [(2, 'a "b", c', "d\\"), (1, "t", '"')],
        ),
        (CsvDialect(header=False), "2,a,b\r\n1,c,d", [(2, "a", "b"), (1, "c", "d")]),
        (
            CsvDialect(multi_line=True),
            'S,T,T\n2,a,"b\nc"\n２,d,e',
            [(2, "a", "b\nc"), (None, "d", "e")],
        ),
    ],
)
def test_reads_non_default_dialects(spark, tmp_path, dialect, content, records):
    (tmp_path / "reviews.csv").write_bytes(content.encode())
    assert read_reviews(spark, str(tmp_path), dialect).collect() == records


@pytest.mark.parametrize("data", ["typical_data", "odd_data"])
def test_complete_records_match_sql(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(data)
    sql = f"WITH {RECORDS_CTE} SELECT sentiment, title, text FROM records WHERE {IS_COMPLETE}"
    records_df = ingestion.read_complete_records(
        spark, write_review_files(data_dir, tmp_path)
    )
    assert_same_rows(records_df, run_sql(sql, data_dir))


def test_merge_exports_preserves_content_except_line_breaks(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    expected = Counter()
    for export in odd_tables.build_tables()["export_files"]:
        (tmp_path / f"exports/{export['export_id']}.csv").write_bytes(
            export["content"].encode()
        )
        for code, *fields in csv.reader(io.StringIO(export["content"], newline="")):
            sentiment = int(code) if re.fullmatch(r"[+-]?\d{1,9}", code) else None
            expected[
                sentiment,
                *(re.sub("\r\n|\r|\n", " ", field) or None for field in fields),
            ] += 1

    for _ in range(2):
        merged_df = ingestion.merge_exports(
            spark, str(tmp_path / "exports"), str(tmp_path)
        )
        assert Counter(map(tuple, merged_df.collect())) == expected
    headers = {
        part.read_text().partition("\n")[0]
        for part in tmp_path.glob("merged_csv/*.csv")
    }
    assert headers == {"Sentiment,Title,Text"}


def test_incomplete_records_are_quarantined_with_their_null_fields(
    spark, odd_data, tmp_path
):
    report = ingestion.csv_reject_report(spark, odd_data, str(tmp_path)).collect()
    quarantined_rows = spark.read.parquet(str(tmp_path / "quarantine")).collect()
    reject_counts = Counter(
        {row.file_id: row.n_records - row.n_complete for row in report}
    )
    assert Counter(row.file_id for row in quarantined_rows) == reject_counts
    assert {row.line: row.null_fields for row in quarantined_rows}['2,"'] == [
        "title",
        "text",
    ]


def test_file_audit_matches_line_audit(spark, odd_data, tmp_path):
    csv_path = write_review_files(odd_data, tmp_path / "csv")
    main(["audit", "--input", csv_path, "--output", str(tmp_path / "files")])
    line_report_df = ingestion.csv_reject_report(
        spark, odd_data, str(tmp_path / "lines")
    )

    def read_output(table):
        return spark.read.parquet(str(tmp_path / table)).drop("file_id", "line_no")

    assert_same_rows(
        read_output("files/reject_counts"),
        line_report_df.filter("n_records > 0").drop("file_id"),
    )
    assert collect_sorted_rows(read_output("files/quarantine")) == collect_sorted_rows(
        read_output("lines/quarantine")
    )


def test_balanced_sample_is_written_in_input_csv_format(spark, typical_data, tmp_path):
    sample_df = balanced_sample(spark, typical_data, str(tmp_path))
    written_df = read_reviews(spark, str(tmp_path / "sample_csv"))
    n_per_class = sample_df.count() // 2
    assert collect_sorted_rows(written_df.groupBy("sentiment").count()) == [
        (1, n_per_class),
        (2, n_per_class),
    ]
