"""Tests for jobs on small synthetic inputs with hand-computed expected results."""

from itertools import count

import pytest

from tastetrail.plans import discovery, ingestion, profiling
from tests.brute_force import digest
from tests.compare import assert_rows_equal
from tests.made_up_store import NAN, write_store

# Users 1 and 2 have similarity 0.5, user 4 has 0.2 with both, and user 3 has no neighbour.
TRAIN = {1: "ABC", 2: "ABDE", 3: "CA", 4: "BDFGC"}
TEST = {1: "D", 2: "CF", 3: "B"}
RATINGS = {(2, "D"): 5.0, (4, "D"): 1.5, (1, "C"): 4.0, (4, "C"): 0.5, (4, "F"): 2.5}


def find_movie_id(name):
    """Return a movie ID for which the hash split assigns each user's rating as listed in ``TRAIN`` and ``TEST``."""
    is_train_by_user = {
        user: subset is TRAIN
        for subset in (TRAIN, TEST)
        for user, names in subset.items()
        if name in names
    }
    candidate_ids = count(10_000 * ord(name))
    return next(
        n
        for n in candidate_ids
        if all(
            (digest(0, user, n) < "b3333333") == is_train
            for user, is_train in is_train_by_user.items()
        )
    )


@pytest.fixture(scope="module")
def four_users(tmp_path_factory):
    ratings = [
        (user, find_movie_id(name), RATINGS.get((user, name), 3.0), ts)
        for subset in (TRAIN, TEST)
        for user, names in subset.items()
        for ts, name in enumerate(names)
    ]
    return write_store(tmp_path_factory.mktemp("four"), {"ratings": ratings})


def test_frequent_rating_paths(spark, tmp_path):
    histories = [
        [1, 2, 3, 4],
        [1, 1, 2, 3, 4],
        [9, 1, 2, 2, 3, 4],
        [1, 2, 3, 4, 3, 4],
        [1, 2, 3, 9, 4],
        [2, 3, 1],
    ]
    ratings = [
        (user, item, 3.0, ts)
        for user, items in enumerate(histories)
        for ts, item in enumerate(items)
    ]
    actual_df = discovery.frequent_rating_paths(
        spark, write_store(tmp_path, {"ratings": ratings})
    )
    assert_rows_equal(actual_df, [("1>2", 2, 5), ("2>3", 2, 6), ("1>2>3", 3, 5)])


def test_ratings_quality_report(spark, tmp_path):
    ratings = [
        (1, 1, NAN, 5),
        (1, 1, NAN, 5),
        (1, 2, 3.25, 0),
        (2, 9, 5.5, 5),
        (None, 1, 4.0, 5),
        (3, None, None, 5),
    ]
    tables = {
        "ratings": ratings,
        "movies": [(n, "Film", "Drama") for n in range(1, 6)],
        "movie_tags": [(1, 3, "x", 5)],
    }
    expected = {
        "null_field": 2,
        "out_of_scale": 3,
        "off_step": 1,
        "bad_time": 1,
        "repeated_row": 1,
        "repeated_pair": 1,
        "unknown_movie": 1,
        "thin_user": 3,
        "unused_movie": 2,
    }
    assert_rows_equal(
        profiling.ratings_quality_report(spark, write_store(tmp_path, tables)),
        expected.items(),
    )


@pytest.mark.parametrize(
    "job, kind, line, expected",
    [
        (
            ingestion.ingest_movies_csv,
            "movies",
            '07," A, ""B"" (1999) ",X| Y|X',
            (7, 'A, "B" (1999)', 1999, ["X", "Y"]),
        ),
        (
            ingestion.ingest_movies_dat,
            "movies",
            "7::A: B (2001-)::(no genres listed)",
            (7, "A: B (2001-)", None, []),
        ),
        (
            ingestion.ingest_tags_csv,
            "tags",
            '1,2," So, slów ",03',
            (1, 2, " So, slów ", 3),
        ),
        (ingestion.ingest_links_csv, "links", "7,0012,", (7, "0012", None)),
        (
            ingestion.ingest_users_dat,
            "users",
            "7:: f ::25::9::01234",
            (7, "F", "grown", None, "01234"),
        ),
    ],
)
def test_catalog_ingestion_jobs(spark, tmp_path, job, kind, line, expected):
    lines = [(5, kind, "file", 1, "x" + line), (6, kind, "file", 2, line)]
    store = write_store(
        tmp_path,
        {
            "catalog_lines": lines,
            "dat_lines": lines,
            "profile_codes": [("age", 25, "grown")],
        },
    )
    assert_rows_equal(job(spark, store), [(6, *expected)])
