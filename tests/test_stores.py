"""Tests for versioned stores: merges, idempotent redelivery and recovery from interrupted merges."""

import random
from datetime import datetime
from pathlib import Path

import pytest

from tallywick.operators.rating_stores import LatestRatings, ProductScores
from tallywick.operators.ratings import compute_max_normalized_rating
from tallywick.operators.word_store import WordCountStore
from tallywick.operators.words import add_counts
from tallywick.plans.side_tables import create_local_df
from tallywick.sources.folders import Folder
from tallywick.sources.readers import read_lines
from tallywick.sources.versions import VersionedStore
from tests.comparing import assert_same_rows
from tests.failures import stopping_after_publishing, stopping_before_publishing
from tests.measuring import measured
from tests.text_files import write_text_file

REVIEW_HISTORY = [
    ("p1", "u1", 5.0, datetime(1970, 1, 1, 0, 1, 40, 900_000)),
    ("p2", "u1", 3.0, None),
    ("p3", "u2", 2.0, datetime(1970, 1, 1, 0, 1, 40)),
]


@pytest.fixture
def history(spark):
    schema = (
        "product_id string, user_id string, rating double, reviewed_at timestamp_ntz"
    )
    return create_local_df(spark, REVIEW_HISTORY, schema)


@pytest.fixture
def delivery(spark, tmp_path_factory):
    """Return a factory that writes files to a new directory and reads their lines as a DataFrame."""

    def create_batch_df(**files):
        batch_dir = tmp_path_factory.mktemp("delivery")
        for name, lines in files.items():
            write_text_file(batch_dir / name, lines)
        return read_lines(spark, str(batch_dir))

    return create_batch_df


def create_single_count_df(spark):
    return create_local_df(spark, [("a", 1)], "word string, n long")


def test_read_before_first_version_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedStore(spark, str(tmp_path / "new")).read("counts")


def test_tables_are_published_atomically(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    with store.new_version() as draft:
        draft.replace("first", create_single_count_df(spark))
    with pytest.raises(KeyboardInterrupt), store.new_version() as draft:
        draft.merge("first", create_single_count_df(spark), add_counts)
        draft.replace("second", create_single_count_df(spark))
        raise KeyboardInterrupt
    assert_same_rows(store.read("first"), [("a", 1)])
    assert "second" not in store.latest()


def test_concurrent_write_conflict_fails_second_commit(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    with pytest.raises(
        FileExistsError
    ), store.new_version(), store.new_version() as concurrent_draft:
        concurrent_draft.replace("counts", create_single_count_df(spark))
    assert store.read("counts").count() == 1


def test_merged_parts_are_compacted_and_old_versions_stay_readable(spark, tmp_path):
    store = VersionedStore(spark, str(tmp_path))
    for _ in range(5):
        with store.new_version() as draft:
            draft.merge(
                "counts", create_single_count_df(spark), add_counts, max_parts=3
            )
    versions = list(store.versions())
    assert [len(version.parts("counts")) for version in versions] == [2, 1, 3, 2, 1]
    assert [version.read("counts", add_counts).first().n for version in versions] == [
        5,
        4,
        3,
        2,
        1,
    ]
    assert (
        list(map(Path, store.superseded_folders())) == sorted(tmp_path.glob("v*"))[:3]
    )


@pytest.mark.parametrize("max_parts", [1, 2])
def test_upsert_keeps_latest_rating_regardless_of_arrival_order(
    spark, tmp_path, history, delivery, max_parts
):
    store = LatestRatings(spark, str(tmp_path), max_parts)
    store.merge_history(history)
    initial_rows = store.read().collect()
    lines_df = delivery(
        new=["p1,u1,1,99", "p2,u1,1,0", "p3,u2,4,100", "p4,u3,2,soon", "p4,u3"]
    )

    with stopping_before_publishing(), pytest.raises(OSError, match="stopped"):
        store.merge_lines(lines_df)
    assert_same_rows(store.read(), initial_rows)
    for _ in range(2):
        store.merge_lines(lines_df)
        assert_same_rows(
            store.read().drop("user_id"),
            [("p1", 5.0, 100), ("p2", 1.0, 0), ("p3", 4.0, 100), ("p4", 2.0, None)],
        )


def test_new_review_rescores_other_products_rated_by_same_user(
    spark, tmp_path, history, delivery
):
    store = ProductScores(spark, str(tmp_path))
    store.initialize(history)
    with stopping_before_publishing(), pytest.raises(OSError, match="stopped"):
        store.merge_lines(delivery(monday=["p4,u1,1"]))

    expected_changes = [("p1", 1.0, 2.0), ("p2", -1.0, 0.0), ("p4", None, -2.0)]
    assert_same_rows(store.merge_lines(delivery(monday=["p4,u1,1"])), expected_changes)
    store.initialize(history)
    assert store.merge_lines(delivery(monday=["p4,u1,1"])).isEmpty()
    assert_same_rows(store.last_changes(), expected_changes)
    assert_same_rows(
        store.read(), [("p1", 2.0), ("p2", 0.0), ("p3", 0.0), ("p4", -2.0)]
    )


@pytest.mark.parametrize(
    "stopping", [stopping_before_publishing, stopping_after_publishing]
)
def test_each_file_is_counted_exactly_once(spark, tmp_path, delivery, stopping):
    store = WordCountStore(spark, str(tmp_path))
    assert store.merge_lines(delivery(one=["a a b"], blank=["  "])) == 2
    overlapping_df = delivery(one=["a a b"], two=["a", "c"])
    with stopping(), pytest.raises(OSError, match="stopped"):
        store.merge_lines(overlapping_df)
    store.merge_lines(overlapping_df)

    assert_same_rows(store.read(), [("a", 3, 2), ("b", 1, 1), ("c", 1, 1)])
    assert_same_rows(store.merged_files(), [("one", 1), ("blank", 1), ("two", 2)])


def test_files_are_deduplicated_by_name_and_content(spark, tmp_path):
    def merge(dir_glob):
        return store.merge_lines(read_lines(spark, f"{tmp_path}/{dir_glob}"))

    for dir_name, line in [
        ("d1", "a"),
        ("d2", "a b"),
        ("e1", "a c"),
        ("e2", "a c"),
        ("e3", "d"),
    ]:
        write_text_file(tmp_path / dir_name / "part-00000", [line])
    store = WordCountStore(spark, str(tmp_path / "store"))
    assert [merge("d1"), merge("d2"), merge("d1"), merge("[de]?"), merge("e2")] == [
        1,
        1,
        0,
        2,
        0,
    ]
    assert_same_rows(store.read(), [("a", 3, 3), ("b", 1, 1), ("c", 1, 1), ("d", 1, 1)])


def test_latest_version_lookup_uses_few_existence_checks(spark, tmp_path, monkeypatch):
    store = VersionedStore(spark, str(tmp_path))
    exists_calls = []
    original_exists = Folder.exists
    for version_number in range(37):
        with store.new_version() as draft:
            assert draft.number == version_number
    with pytest.raises(ValueError, match="is 37, not 39"), store.new_version(39):
        pass
    monkeypatch.delattr(Folder, "names")
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    assert store.latest().number == 36
    assert len(exists_calls) <= 13


def create_large_reviews_df(spark):
    """Create 20,000 reviews across 5,000 users and 5,000 products, with four reviews each."""
    return spark.range(20_000).selectExpr(
        "concat('p', id % 5000) AS product_id",
        "concat('u', id DIV 4) AS user_id",
        "double(1 + id % 5) AS rating",
        "CAST(NULL AS timestamp_ntz) AS reviewed_at",
    )


def test_small_merges_write_few_rows_even_with_compaction(spark, tmp_path, delivery):
    rating_store = LatestRatings(spark, f"{tmp_path}/a", 3)
    word_store = WordCountStore(spark, f"{tmp_path}/b", 3)
    rating_store.merge_history(create_large_reviews_df(spark))
    word_store.merge_lines(delivery(large=map(str, range(20_000))))
    with measured(spark) as metrics:
        for day in range(4):
            for store in (rating_store, word_store):
                store.merge_lines(delivery(small=[f"p1,u0,{day},{day}"]))
    assert 0 < metrics.rows_written < 30 and metrics.rows_shuffled < 100
    assert (rating_store.read().count(), word_store.read().count()) == (20_000, 20_004)


def test_small_refresh_does_not_rewrite_or_shuffle_stored_pairs(
    spark, tmp_path, delivery
):
    store = ProductScores(spark, str(tmp_path))
    store.initialize(create_large_reviews_df(spark))
    with measured(spark) as metrics:
        changes_df = store.merge_lines(delivery(small=["p0,u0,5"]))
    assert not changes_df.isEmpty()
    assert 0 < metrics.rows_written < 10 and metrics.rows_shuffled < 100


def test_score_decreases_when_new_top_reviewer_mean_increases(
    spark, tmp_path, delivery
):
    store = ProductScores(spark, str(tmp_path))
    for lines in (["p,a,4", "x,a,2", "p,b,4"], ["x,a,6", "x,b,2"], ["x,b,6"]):
        store.merge_lines(delivery(reviews=lines))
    assert_same_rows(store.read(), [("p", 0.0), ("x", 2.0)])


@pytest.mark.parametrize("large", [False, True])
def test_incremental_refresh_matches_full_recompute(
    spark, tmp_path, delivery, request, large
):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(1)
    store = ProductScores(spark, str(tmp_path))
    all_reviews = []
    for guest_rating in (2.0, 5.0, 1.0):
        new_reviews = [
            (f"p{rng.randrange(30)}", "guest", guest_rating) for _ in range(15)
        ]
        new_reviews += [
            (f"p{n}", f"u{rng.randrange(40)}", rng.randint(2, 10) / 2)
            for n in range(30)
        ]
        store.merge_lines(
            delivery(same_name=[",".join(map(str, review)) for review in new_reviews])
        )
        all_reviews += new_reviews
        all_reviews_df = create_local_df(
            spark, all_reviews, "product_id string, user_id string, rating double"
        )
        assert_same_rows(store.read(), compute_max_normalized_rating(all_reviews_df))
