"""End-to-end CLI tests, from input files to reports. The malformed lines are synthetic."""

import re

import numpy as np
import pytest

from tallywick.jobs import cli
from tallywick.jobs.clustering_evaluation import evaluate_clustering_files
from tallywick.jobs.kmeans_sweep import sweep_point_files
from tallywick.jobs.product_ranking import rank_products_in_files
from tallywick.jobs.word_statistics import count_words_in_files
from tallywick.sources.line_counts import NoValidLinesError
from tests import brute_force
from tests.measuring import measured
from tests.text_files import read_output_lines, write_text_file


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Provide a function that runs a command and returns its stdout lines with timings zeroed."""
    monkeypatch.setattr(cli, "create_session", lambda: spark)

    def run_command(*args):
        cli.main(list(map(str, args)))
        return re.sub(
            r"(Time .* = )\d+", r"\g<1>0", capsys.readouterr().out
        ).splitlines()

    return run_command


def test_rank_products(run, tmp_path):
    lines = [
        "p1,u1,5,100",
        "p2,u1,1,101",
        "p3,u1,1",
        "p6,u4,5",
        "p6,u4,3",
        "p2,u2,4",
        "p4,u2,2",
    ]
    path = write_text_file(tmp_path / "reviews.csv", [*lines, "p7,u5"])
    assert run("rank-products", 8, 2, path) == [
        f"INPUT PARAMETERS: K=8 T=2 file={path}",
        "",
        "OUTPUT:",
        "Product p1 maxNormRating 2.6666667",
        "Product p2 maxNormRating 1.0",
    ]
    with pytest.raises(Exception, match="malformed review line: p7,u5"):
        run("rank-products", 8, 2, path, "--strict")


def test_ranking_with_many_tied_users_scans_input_only_twice(spark, tmp_path):
    path = write_text_file(
        tmp_path / "reviews", [f"p{n},u{n // 2},{1 + n % 2}" for n in range(1_200)]
    )
    with measured(spark) as metrics:
        report = rank_products_in_files(spark, 1, 3, path)
    assert [row.product_id for row in sorted(report.result.collect())] == [
        "p1",
        "p1001",
        "p1003",
    ]
    # The materialized aggregates for the 600 users are also read twice.
    assert metrics.rows_read < 2 * 1_200 + 2 * 600 + 100


@pytest.mark.parametrize(
    ("command", "lines", "notice"),
    [
        (
            "rank-products 1 1 {}",
            ["p,u,1", "", "p,u,", "p,u,x"],
            "empty: 1; wrong field count: 1; bad number: 1",
        ),
        (
            "evaluate-clustering {} 2 5 --dimension 1",
            ["1,0", "1,2", "1,x", "x,x"],
            "bad number: 1; bad label: 2",
        ),
        (
            "sweep-k {} 1 1 5 9 1 --dimension 1",
            ["1 a", "1", "1  a", "? a"],
            "wrong field count: 2; bad number: 1",
        ),
    ],
)
def test_skipped_lines_are_counted(
    spark, tmp_path, capsys, monkeypatch, command, lines, notice
):
    monkeypatch.setattr(cli, "create_session", lambda: spark)

    def run_and_get_stderr(name, input_lines):
        cli.main(
            [
                *command.format(write_text_file(tmp_path / name, input_lines)).split(),
                "--require-usable",
            ]
        )
        return capsys.readouterr().err

    assert run_and_get_stderr("some", lines) == f"Skipped 3 of 4 lines; {notice}\n"
    assert run_and_get_stderr("empty", []) == ""
    with pytest.raises(NoValidLinesError, match=f"Skipped 3 of 3 lines; {notice}"):
        run_and_get_stderr("none", lines[1:])


def test_word_statistics(run, tmp_path):
    path = write_text_file(
        tmp_path / "text", ["to be or not to be", " a  b  ", "", "  ", "a😀"]
    )
    expected = [
        "Number of documents = 5",
        "Number of distinct words in the documents = 8",
        "Average word length = 1",
    ]
    assert run("word-statistics", 3, path) == expected
    assert run("word-statistics", 3, path, "--report", tmp_path / "report") == []
    assert (tmp_path / "report").read_text().splitlines() == expected
    with pytest.raises(FileExistsError):
        run("word-statistics", 3, path, "--report", path)


def test_evaluate_clustering(run, tmp_path):
    path = write_text_file(
        tmp_path / "points.csv", ["0,0", "2,0", "10,1", "12,1", "5,2"]
    )
    report = "\n".join(run("evaluate-clustering", path, 2, 5))
    assert re.fullmatch(
        r"Value of approxSilhFull = 0\.979608\d+\nTime to compute approxSilhFull = 0 ms\n"
        r"Value of exactSilhSample = 0\.979608\d+\nTime to compute exactSilhSample = 0 ms",
        report,
    )
    with pytest.raises(Exception, match="label 2 is outside 0 to 1"):
        run("evaluate-clustering", path, 2, 5, "--strict")


def test_sweep_k(run, tmp_path):
    path = write_text_file(
        tmp_path / "points", ["0 500", "0 -500", "9 500", "9 ?", "x y"]
    )
    timing_lines = [
        "Time for clustering = 0",
        "Time for silhouette computation = 0",
        "",
    ]
    assert run("sweep-k", path, 2, 2, 20, 100, 3) == [
        *["Time for input reading = 0", ""],
        *["Number of clusters k = 2", "Silhouette coefficient = 1.0", *timing_lines],
        *["Number of clusters k = 3", "Silhouette coefficient = 1.0", *timing_lines],
    ]
    assert "Silhouette coefficient = 1.0" not in run(
        "sweep-k", path, 2, 1, 9, 99, 1, "--keep-last"
    )
    with pytest.raises(Exception, match="malformed point line: x y"):
        run("sweep-k", path, 2, 2, 20, 100, 3, "--strict")


def test_audit_reports_first_malformed_line(run, tmp_path):
    path = write_text_file(tmp_path / "points", ["1 2", "1 2", "1", "", "3 4"])
    (line,) = run("audit", "points", path)
    assert line.endswith(
        "points: 5 lines, 4 distinct, 1 empty, 2 malformed, the first in line 3"
    )


def test_load_points_quarantines_malformed_lines(run, tmp_path):
    path = write_text_file(tmp_path / "points", ["1 2 a", "1 2 b", "1"])
    table = tmp_path / "table"
    report = run(
        "load-points", path, table, "--drop-last", "--quarantine", tmp_path / "bad"
    )
    assert report == [f"Loaded 2 rows into {table}"]
    assert read_output_lines(tmp_path / "bad") == ["1"]


@pytest.mark.parametrize(
    ("command", "first", "again"),
    [
        ("merge-words", "New files = 1", "New files = 0"),
        ("merge-ratings", "Stored ratings = 2", "Stored ratings = 2"),
        ("refresh-scores", "Changed scores = 2", "Changed scores = 0"),
        ("ingest-reviews", "Stored reviews = 3", "Stored reviews = 3"),
    ],
)
def test_update_commands_are_idempotent(run, tmp_path, command, first, again):
    write_text_file(
        tmp_path / "inbox/monday", ["p1,u1,5,1", "p1,u1,4,2", "p2,u1,3", "p3"]
    )
    reports = [run(command, tmp_path / "inbox", tmp_path / "store") for _ in range(2)]
    assert [report[0] for report in reports] == [first, again]


def test_runs_query_by_name(run, data_dirs, tmp_path, capsys):
    table = tmp_path / "top"
    report = run("query", "top_products", data_dirs["awkward"], table)
    assert report == [f"Wrote 10 rows to {table}"]
    with pytest.raises(SystemExit, match="0"):
        run("query", "--help")
    assert (
        "top_products\n      The products with the highest scores."
        in capsys.readouterr().out
    )


@pytest.mark.parametrize(
    "command",
    [
        "",
        "rank-products 8 path",
        "rank-products 0 10 path",
        "rank-products 8 ten path",
        "evaluate-clustering path 3 0",
        "sweep-k path 8 5 20 4000",
        "sweep-k path 8 0 20 4000 8",
        "word-statistics -1 path",
    ],
)
def test_invalid_arguments_are_rejected(run, command):
    with pytest.raises(SystemExit, match="2"):
        run(*command.split())


@pytest.mark.parametrize(
    ("job", "arguments"),
    [
        (rank_products_in_files, (8, -1, "path")),
        (count_words_in_files, (1.5, "path")),
        (evaluate_clustering_files, ("path", 0, 10)),
        (sweep_point_files, ("path", 8, 5, 20, 0, 8)),
    ],
)
def test_jobs_validate_arguments_before_using_spark(job, arguments):
    with pytest.raises(ValueError, match="must be"):
        job(None, *arguments)


@pytest.fixture
def places():
    """Generate lat/lon points in three clusters, one dominant with a heavily duplicated point."""
    rng = np.random.default_rng(3)
    labels = rng.choice(3, 4000, p=[0.08, 0.88, 0.04])
    points = (
        rng.normal(size=(4000, 2)) * 0.02 + 0.2 * labels[:, None] + [40, -74]
    ).round(4)
    points[np.flatnonzero(labels == 1)[::3]] = [40.2, -73.8]
    return points, labels


def test_sampled_evaluation_approximates_exact_silhouette(spark, tmp_path, places):
    points, labels = places
    path = write_text_file(
        tmp_path / "in", (f"{x},{y},{label}" for (x, y), label in zip(points, labels))
    )
    row = evaluate_clustering_files(spark, path, k=3, t=500).result.first()
    scores = brute_force.compute_silhouette_scores(points, labels)[2]
    inclusion_probs = np.minimum(500 / np.bincount(labels), 1)[labels]
    assert row.n_points == len(points)
    assert row.sample_size == pytest.approx(inclusion_probs.sum(), abs=100)
    assert row.approx_silh_full == pytest.approx(scores.mean(), abs=0.01)
    assert row.exact_silh_sample == pytest.approx(
        np.average(scores, weights=inclusion_probs), abs=0.01
    )


def test_sampled_sweep_approximates_exact_silhouette(spark, tmp_path, places):
    points, _ = places
    path = write_text_file(tmp_path / "in", (f"{x} {y} tag" for x, y in points))
    rows = sweep_point_files(spark, path, 2, 3, 20, 1500, 4).result.collect()
    assert [(row.k, row.n_points) for row in rows] == [
        (k, len(points)) for k in (2, 3, 4)
    ]
    for row in rows:
        labels = brute_force.assert_converged(points, row.centers, row.k)
        assert row.silhouette == pytest.approx(
            brute_force.silhouette(points, labels), abs=0.03
        )
