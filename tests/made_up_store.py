"""A small synthetic test store with learnable user preferences and a wide range of edge-case rows."""

import random
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from tastetrail.sources.store import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}
LARGE_ID = 5_000_000_000
POPULAR_ITEM_ID = 7
FEED_START = 1_735_689_600
NAN = float("nan")


def write_table(path, table_name, rows):
    fields = [column.split() for column in SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_store(store_dir, tables):
    """Write every store table as Parquet. Tables missing from ``tables`` are written empty."""
    for table_name in SCHEMAS:
        write_table(
            store_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(store_dir)


def make_feed_row(
    event_id, user_id, item_id, rating, ts, deleted=False, logged_ts=FEED_START
):
    return (
        event_id,
        user_id,
        item_id,
        rating,
        ts,
        deleted,
        datetime.fromtimestamp(logged_ts, timezone.utc),
    )


def make_synthetic_tables():
    rng = random.Random(11)
    base_ratings = _make_community_ratings(rng)
    return {
        "ratings": base_ratings + _make_edge_case_ratings(rng, base_ratings),
        "rating_feed": _make_feed(rng, base_ratings),
        "movies": _make_movies(rng, base_ratings),
        "movie_tags": _make_tags(),
        "user_profiles": _make_profiles(rng, base_ratings),
        "profile_codes": [
            ("age", 1, "young"),
            ("age", 25, "grown"),
            ("occupation", 1, "potter"),
            ("occupation", 7, "diver"),
        ],
        "rating_lines": [
            (line_id, *rest)
            for line_id, _, *rest in _make_archive(
                {"ratings": _make_csv_rating_lines(base_ratings)}
            )
        ],
        "catalog_lines": _make_archive(
            {"movies": CSV_MOVIES, "tags": CSV_TAGS, "links": CSV_LINKS}
        ),
        "dat_lines": _make_archive(
            {
                "ratings": _make_dat_rating_lines(base_ratings),
                "movies": DAT_MOVIES,
                "users": DAT_USERS,
            }
        ),
    }


def _make_community_ratings(rng):
    """Generate ratings for five user communities, a few of which are linked by a shared movie.

    Users rate their own community's movies in roughly the same order.
    """
    rows = []
    for community in range(5):
        id_offset = LARGE_ID if community == 2 else 0
        item_quality = {
            100 * (community + 1) + n + id_offset: rng.uniform(1, 4.5)
            for n in range(24)
        }
        for user in range(
            20 * community + 1 + id_offset, 20 * community + 15 + id_offset
        ):
            user_bias = rng.uniform(0.85, 1.15)
            ts = 1_500_000_000 + rng.randrange(10**6)
            for item, quality in item_quality.items():
                ts += rng.choice([0, 60, 4000, 90_000])
                if rng.random() < 0.85:
                    rows.append(
                        (
                            user,
                            item,
                            min(5, int(2 * user_bias * quality + rng.random()) / 2),
                            ts,
                        )
                    )
            if community < 3 and rng.random() < 0.2:
                rows.append((user, POPULAR_ITEM_ID, 4.0, ts + 1))
    return rows


def _make_edge_case_ratings(rng, base_ratings):
    hot_item_rows = [
        (user, POPULAR_ITEM_ID, rng.choice([4.5, 5.0]), 1_600_000_000 + n // 3)
        for user in (1, 2, 23, 500)
        for n in range(70)
    ]
    isolated_user_rows = [
        (user, 2000 + 10 * user + n, 3.0, 1_400_000_000 + n)
        for user in range(600, 610)
        for n in range(user % 3 + 1)
    ]
    cold_start_rows = [(user, 101, 2.5, 1_450_000_000) for user in range(700, 706)]
    invalid_ratings = [
        (3, 101, rating, 5) for rating in (0.0, -1.0, 5.5, NAN, float("inf"), None)
    ]
    rows_with_nulls = [
        (None, 101, 3.0, 5),
        (3, None, 3.0, 5),
        (3, 101, 3.0, None),
        (800, None, None, None),
        (None,) * 4,
    ]
    # The second-to-last timestamp falls in the hour skipped by daylight saving time in New York.
    edge_timestamp_rows = [
        (4, 900 + n, 3.25, ts)
        for n, ts in enumerate(
            [0, -5, 1_650_122_453_000, 1_710_037_800, 253_402_300_799]
        )
    ]
    repeat_ratings = [
        (user, item, 1.0, ts + rng.choice([0, 9]))
        for user, item, _, ts in rng.sample(base_ratings, 15)
    ]
    duplicates = rng.sample(base_ratings, 15) + invalid_ratings + rows_with_nulls
    return (
        hot_item_rows
        + isolated_user_rows
        + cold_start_rows
        + invalid_ratings
        + rows_with_nulls
        + edge_timestamp_rows
        + repeat_ratings
        + duplicates
        + [(-3, -8, 0.5, 1), (0, 0, 5.0, 1)]
    )


def _make_feed(rng, base_ratings):
    changes = []
    for _ in range(150):
        user, item, _, _ = rng.choice(base_ratings[:300])
        user = rng.choice([user, user, user, 900 + user % 3])
        item = rng.choice([item, item, item + 1, POPULAR_ITEM_ID, 9000 + item % 2])
        deleted = rng.random() < 0.15
        ts = FEED_START + rng.randrange(4) * 86_400 + rng.randrange(6) * 900
        changes.append(
            (user, item, None if deleted else rng.randrange(1, 11) / 2, ts, deleted)
        )
    for (user, item, _, ts), ts_offset in zip(base_ratings[400:], (-1, 0, 1, -1, 0, 1)):
        changes.append((user, item, 0.5, ts + ts_offset, len(changes) % 2 == 0))
    session_events = [
        (950, 9500, 3.0, FEED_START + second, False)
        for second in (0, 3600, 1800, 5401, 5401)
    ]
    invalid_rows = [
        (None, 1, 3.0, 9),
        (1, None, 3.0, 9),
        (1, 101, None, 9),
        (1, 101, 3.0, None),
        (1, 101, 7.0, 9),
        (1, 101, NAN, 9),
    ]
    changes += [
        *session_events,
        *((*row, False) for row in invalid_rows),
        (1, None, None, 9, True),
        (951, 101, 2.0, -7, False),
    ]
    event_ids = rng.sample(range(-5, 1000), len(changes))
    rows = [
        make_feed_row(event_id, *change, FEED_START + rng.randrange(10**6) + 0.75)
        for event_id, change in zip(event_ids, changes)
    ]
    return rows + rng.sample(rows, 20)


def _make_movies(rng, base_ratings):
    genres = [
        "Comedy|Drama",
        "Drama",
        " Drama | War|Drama|",
        "",
        None,
        "(no genres listed)",
        "war|(no genres listed)",
        "| |",
    ]
    titles = [
        "Émber, The (1999)",
        "  éMBER,  the (1999) ",
        "Ember, The (1999)",
        None,
        "",
        "  ",
        "\tOpen (2001-)",
    ]
    items = sorted({item for _, item, _, _ in base_ratings})[3:] + [
        POPULAR_ITEM_ID,
        9998,
        9999,
    ]
    return [
        (item, rng.choice([*titles, *[f"Film {item} (2005)"] * 20]), rng.choice(genres))
        for item in items
    ]


def _make_tags():
    tags = [
        "Slow  Burn",
        " slow burn",
        "ÖDD",
        "ödd",
        "odd",
        "z",
        "\U0001f3ac",
        "～",
        "\ttab",
        "a, b",
        "",
        "   ",
        None,
    ]
    user_tags = [(user, tag) for n, tag in enumerate(tags) for user in range(n % 3 + 1)]
    return [
        (user, item, tag, None if user else 5)
        for user, tag in user_tags
        for item in (101, 9998)
    ] * 2


def _make_profiles(rng, base_ratings):
    users = sorted({user for user, _, _, _ in base_ratings})[4:]
    return [
        (
            user,
            rng.choice(["M", "F", " f ", "m", "?", None]),
            rng.choice([1, 25, 7, None]),
            1,
            "01234",
        )
        for user in users
    ]


def _make_archive(lines_by_kind):
    """Distribute each kind's lines round-robin across three files, one with special characters in its name."""
    rows = []
    for kind, lines in lines_by_kind.items():
        for index, file_name in enumerate(
            (f"{kind}-0.txt", f"{kind}-1.txt", f"_{kind} 2/é=%*.txt")
        ):
            rows += [
                (kind, file_name, line_no, line)
                for line_no, line in enumerate(lines[index::3], 1)
            ]
    return [(3 * (len(rows) - index), *row) for index, row in enumerate(rows)]


def _make_csv_rating_lines(base_ratings):
    header = "userId,movieId,rating,timestamp"
    valid_lines = [",".join(map(str, row)) for row in base_ratings]
    edge_case_lines = [
        " 01 , 0101 , 04.50 , 07 ",
        "1,102,5,8,web,",
        "1,103,0.5,999999999999999999",
        '1,104,3.25,9,"x',
        *valid_lines[:9],
    ]
    too_few_fields = ["", " ", "1,2,3.0", "1;2;3.0;4"]
    malformed = [
        "1,2,,4",
        "1,2,NaN,4",
        "1,2,-1,4",
        "1,2,3.,4",
        "1,2,.5,4",
        "1,2,1e0,4",
        '"1",2,3,4',
        "+1,2,3,4",
        "1,2,3,4\t",
    ]
    malformed += [
        "1,2,3,4\r",
        "1,2,3,4\n",
        "١,2,3,4",
        f"{'1' * 19},2,3,4",
        f"{header} ",
        "x,2,9,4",
    ]
    return (
        [header] * 3
        + valid_lines
        + edge_case_lines
        + [header]
        + too_few_fields
        + malformed
        + ["1,2,0.49,4", "1,2,5.01,4", f"1,2,{'9' * 400},4"]
    )


def _make_dat_rating_lines(base_ratings):
    valid_lines = [
        f"{user}::{item}::{int(rating + 0.5)}::{ts}"
        for user, item, rating, ts in base_ratings
    ]
    edge_case_lines = [
        " 1 :: 0101 :: 05 :: 7 ::x",
        "",
        "1::2::3",
        "1::2::3.0::4",
        "1::2::0::4",
        "1::2::6::4",
        "1:::2::3::4",
        "1::2::3::4:",
    ]
    return valid_lines + valid_lines[:5] + edge_case_lines


CSV_MOVIES = [
    "movieId,title,genres",
    '1,"Café, The (1999)",Comedy|Drama',
    '1,"Café, The (1999)",Comedy|Drama',
    '"02"," Say ""hi"", then (0042) "," War | |War|(no genres listed)|war"',
    "3,,",
    '4,"",(no genres listed)',
    "5,Open (2001-),Drama",
    "6,Twice (1999) (٢٠٠١),Drama",
    "7,Back\\slash (1999) ,Drama",
    '8,"' + 'long, ""quoted"" ' * 3000 + '",Drama',
    '9,"Unclosed (1999),Drama',
    '10,Lone " quote,Drama',
    '11,"Tail"x,Drama',
    " 12,Padded id,Drama",
    "13,Too,many,fields",
    "14,Too few",
    "",
]
CSV_TAGS = [
    "userId,movieId,tag,timestamp",
    '1,2," slow,  WÅRM ",3',
    '"1","2","""",004',
    "1,2,\t,3",
    "1,2,null,3",
    "1,2,  ,3",
    '1,2,"",3',
    "1,2,late,",
    "1,2,a,b,3",
    "x,2,tag,3",
]
CSV_LINKS = [
    "movieId,imdbId,tmdbId",
    "1,0000123,0456",
    '2,"007",""',
    "3,1,",
    "4,,5",
    "5,tt1,5",
    "6,1,x",
    "7,1, ",
    "8,1",
    "9,1,2,3",
]
DAT_MOVIES = [
    '1::Road: Part "Two, The (1995)::Action|Action',
    "2:::Colon (1990) ::",
    "3::  ::Drama",
    "4::Émber::(no genres listed)",
    "5::A::B::C",
    "6 ::Padded::Drama",
    "7::Short",
    "",
]
DAT_USERS = [
    "1::F::25::7::01234",
    " 2 :: m :: 01 :: 25 :: ",
    "3::?::x::99999999999::1-2",
    "4::::::::",
    "x::F::1::1::1",
    "5::F::1::1",
    "6::F::1::1::1::1",
]
