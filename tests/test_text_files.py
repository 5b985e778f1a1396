"""Tests for reading, loading and writing text files. The malformed lines are synthetic."""

import gzip
import math
import random
import re
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tallywick.plans.side_tables import create_local_df
from tallywick.sources import line_ids, loading, readers, writers
from tallywick.sources.audit import audit_text_files
from tallywick.sources.line_formats import (
    labeled_point_format,
    point_format,
    review_format,
)
from tests import awkward_tables
from tests.brute_force import create_clustering_df
from tests.comparing import assert_same_rows
from tests.measuring import measured
from tests.text_files import read_output_lines, write_text_file


def test_numeric_fields_accept_only_finite_decimals(spark):
    rng = random.Random(1)
    tokens = [*"0123456789" * 2, *"..ee++--E  dfx\t_", "NaN", "Infinity", "999"]
    fields = {"".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(4000)}
    decimal_re = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
    expected = {
        f: float(f)
        for f in fields
        if decimal_re.fullmatch(f) and math.isfinite(float(f))
    }

    def parse_fields(line_format, template, value_expr):
        rows = [(field, template.format(field)) for field in fields]
        records = line_format.records(
            create_local_df(spark, rows, "field string, line string")
        )
        return dict(records.select("field", expr(value_expr)).collect())

    assert parse_fields(review_format(), "p,u,{}", "rating") == expected
    assert parse_fields(labeled_point_format(2), "1,{},0", "features[1]") == expected
    expected_unpadded = {
        field: value for field, value in expected.items() if " " not in field
    }
    assert parse_fields(point_format(3), "1 {} 3", "features[1]") == expected_unpadded


@pytest.mark.parametrize("ending", [b"", b"\n", b"\r\n"])
def test_loads_one_document_per_line(spark, tmp_path, ending):
    (tmp_path / "in.txt").write_bytes(b'a b\r\n\n  \r"a"\tb \na b' + ending)
    documents = loading.load_documents(
        spark, str(tmp_path / "in.txt"), str(tmp_path / "table")
    )
    ids, texts = zip(*documents.collect())
    assert Counter(texts) == Counter(["a b", "", "  ", '"a"\tb ', "a b"])
    assert len(set(ids)) == 5


def test_reads_gzip_files(spark, tmp_path):
    (tmp_path / "in.csv.gz").write_bytes(gzip.compress(b"p,u,4,100\n"))
    assert_same_rows(readers.read_reviews(spark, str(tmp_path)), [("p", "u", 4.0)])


def test_doc_ids_are_independent_of_file_layout_and_partitioning(
    spark, tmp_path, monkeypatch
):
    lines = ["copy"] * 301 + ["c"] * 3 + ["a", "b", "b"]
    expected = readers.read_documents(
        spark, write_text_file(tmp_path / "all.txt", lines)
    ).collect()
    write_text_file(tmp_path / "parts/1.txt", lines[:9:-1])
    write_text_file(tmp_path / "parts/2.txt", lines[:10])
    monkeypatch.setattr(line_ids, "COPIES_PER_RUN", 2)
    actual = readers.read_documents(spark, str(tmp_path / "parts"))

    assert len({row.doc_id for row in expected}) == len(lines)
    assert_same_rows(actual, expected)
    partition_counts = (
        actual.filter("text = 'copy'").groupBy(spark_partition_id()).count().collect()
    )
    assert len(partition_counts) > 1


def test_audit_numbers_lines_across_input_splits(spark, tmp_path, settings):
    first_bad_line_ids = [*range(1, 500, 19), 500, None]
    for first_bad in first_bad_line_ids:
        is_bad = [
            first_bad is not None and line_id in (first_bad, 500)
            for line_id in range(1, 501)
        ]
        lines = ["" if bad else f"p{n},u,1" for n, bad in enumerate(is_bad)]
        write_text_file(tmp_path / str(first_bad), lines)
    settings("spark.sql.files.maxPartitionBytes", 1_300)
    settings("spark.sql.files.openCostInBytes", 1)
    with measured(spark) as metrics:
        audits = audit_text_files(spark, str(tmp_path), review_format()).collect()
    assert_same_rows(
        [
            (Path(row.file_name).name, row.n_lines, row.first_bad_line_id)
            for row in audits
        ],
        [(str(first_bad), 500, first_bad) for first_bad in first_bad_line_ids],
    )
    assert metrics.rows_read == 500 * len(first_bad_line_ids)


@pytest.mark.parametrize(
    ("load", "options"),
    [(loading.load_reviews, {}), (loading.load_labeled_points, {"dimension": 2})],
)
def test_load_with_quarantine_scans_input_once(spark, tmp_path, load, options):
    path = write_text_file(
        tmp_path / "lines", ["bad", *(f"{n},1,2" for n in range(999))]
    )
    with measured(spark) as metrics:
        load(spark, path, str(tmp_path / "table"), str(tmp_path / "bad"), **options)
    assert 1_000 <= metrics.rows_read < 1_100 and metrics.rows_written == 1_000


def test_infers_most_common_dimension_from_numeric_lines(spark, tmp_path):
    path = write_text_file(
        tmp_path / "points", ["9", "1 2 3", "4 5 6 ", "x y", "x y", "x y"]
    )
    points = readers.read_points(spark, path, strict=False)
    assert_same_rows(
        points.select("features"), [([1.0, 2.0, 3.0],), ([4.0, 5.0, 6.0],)]
    )


def test_reads_high_dimensional_points(spark, tmp_path):
    coordinates = [i / 7 for i in range(5000)]
    path = write_text_file(
        tmp_path / "points", [",".join(map(str, [*coordinates, -3]))]
    )
    assert_same_rows(
        readers.read_labeled_points(spark, path).drop("point_id"), [(coordinates, -3)]
    )


def test_drop_last_skips_parsing_last_field(spark, tmp_path):
    path = write_text_file(tmp_path / "points", ["1 2 3", "4 5 ?  ", "6 7", "8 9  10"])
    points = readers.read_points(spark, path, drop_last=True, strict=False)
    assert_same_rows(points.select("features"), [([1.0, 2.0],), ([4.0, 5.0],)])


def test_min_partitions_repartitions_small_input(spark, tmp_path):
    path = write_text_file(tmp_path / "reviews", ["p,u,1"] * 20)
    assert (
        readers.read_reviews(spark, path, min_partitions=5).rdd.getNumPartitions() == 5
    )


parametrize_loaders = pytest.mark.parametrize(
    ("load", "lines", "n_good"),
    [
        (loading.load_reviews, awkward_tables.REVIEW_LINES, 13),
        (loading.load_labeled_points, awkward_tables.LABELED_LINES, 12),
        (loading.load_points, awkward_tables.POINT_LINES, 36),
    ],
)


@parametrize_loaders
def test_malformed_lines_are_quarantined_unchanged(
    spark, tmp_path, load, lines, n_good
):
    path = write_text_file(tmp_path / "in.txt", lines)
    loaded = load(spark, path, str(tmp_path / "table"), str(tmp_path / "quarantine"))
    assert loaded.count() == n_good
    assert_same_rows(spark.read.parquet(str(tmp_path / "table")), loaded)
    assert read_output_lines(tmp_path / "quarantine") == lines[n_good:]


@parametrize_loaders
def test_load_without_quarantine_raises_on_malformed_lines(
    spark, tmp_path, load, lines, n_good
):
    clean_path = write_text_file(tmp_path / "clean.txt", lines[:n_good])
    assert load(spark, clean_path, str(tmp_path / "first")).count() == n_good
    with pytest.raises(Exception, match=r"malformed [a-z ]+ line"):
        load(
            spark,
            write_text_file(tmp_path / "dirty.txt", lines),
            str(tmp_path / "second"),
        )


@pytest.mark.parametrize("line", ["p7,u5", "p7,u5,bad"])
def test_strict_reader_raises_even_when_all_columns_are_pruned(spark, tmp_path, line):
    with pytest.raises(Exception, match=f"malformed review line: {line}"):
        readers.read_reviews(
            spark, write_text_file(tmp_path / "in", ["p,u,1", line])
        ).count()


def test_load_does_not_overwrite_existing_directory(spark, tmp_path):
    sentinel = Path(write_text_file(tmp_path / "table/kept", ["mine"]))
    with pytest.raises(Exception, match="already exists"):
        loading.load_reviews(
            spark, write_text_file(tmp_path / "in", ["p,u,1"]), str(sentinel.parent)
        )
    assert sentinel.exists()


def test_points_round_trip_without_precision_loss(spark, tmp_path):
    points = [[0.1 + 0.2, -1e-300, 5e-324], [1.7976931348623157e308, 1 / 3, 2e23]]
    clustering = create_clustering_df(spark, points, [-1, 7])
    writers.write_labeled_points(clustering, str(tmp_path / "labeled"))
    writers.write_points(clustering, str(tmp_path / "plain"))

    labeled = readers.read_labeled_points(spark, str(tmp_path / "labeled")).drop(
        "point_id"
    )
    assert sorted(map(tuple, labeled.collect())) == list(zip(points, [-1, 7]))
    unlabeled = readers.read_points(spark, str(tmp_path / "plain"))
    assert sorted(row.features for row in unlabeled.collect()) == points


def test_write_report_formats_rows_with_template(spark, tmp_path):
    df = create_local_df(
        spark, [("100%", 2.5), ("a", 3.0)], "name string, value double"
    )
    writers.write_report(
        df.orderBy("name"), str(tmp_path / "out"), "%s = %.2f", df.columns
    )
    assert read_output_lines(tmp_path / "out") == ["100% = 2.50", "a = 3.00"]
