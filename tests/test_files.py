"""Tests for text file ingestion, export and the CLI."""

from dataclasses import replace
from unittest import mock

import pytest

from tastetrail import cli
from tastetrail.plans import ingestion, preparation
from tastetrail.plans.ingestion import export_ratings_csv
from tastetrail.plans.ingestion_sql import INGEST_RATINGS_CSV, INGEST_RATINGS_DAT
from tastetrail.sources import export, formats
from tastetrail.sources.archive import read_archived_lines, restore_files
from tastetrail.sources.ingest import RejectedLineError, ingest
from tastetrail.sources.lines import TextFiles, add_line_numbers
from tastetrail.sources.store import read_table
from tastetrail.sources.versions import require_latest_version, find_latest_version
from tests.brute_force import Rating, Split
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows, run_sql
from tests.faults import Stopped, stopping
from tests.made_up_store import write_store

HEADER = "userId,movieId,rating,timestamp"


@pytest.fixture
def delivery(tmp_path):
    """A synthetic ratings file with a byte order mark, mixed line endings and deliberately malformed lines."""
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    content = f"\ufeff{HEADER}\r\n1,2,3.5,4\r\n\n{HEADER}\nx,2,3,4\n1,2,9,4\n5,6,1,7"
    (input_dir / "ratings.csv").write_bytes(content.encode())
    (input_dir / "notes.txt").write_text("not ratings")
    return TextFiles(str(input_dir), pattern="ratings*")


def test_ingest_is_idempotent_and_quarantines_rejected_lines(
    spark, delivery, tmp_path, caplog
):
    for _ in range(2):
        ingest(spark, delivery, formats.RATINGS_CSV, f"{tmp_path}/out")
    version = require_latest_version(spark, f"{tmp_path}/out")
    assert version.notes["n_rejected"] == 3 and "3 lines do not fit" in caplog.text
    assert_rows_equal(
        version.table("ratings").drop("file_name"),
        [(1, 2, 3.5, 4, 2), (5, 6, 1.0, 7, 7)],
    )
    rejected = [
        (3, "bad_fields", ""),
        (5, "malformed", "x,2,3,4"),
        (6, "out_of_scale", "1,2,9,4"),
    ]
    assert_rows_equal(
        version.table("quarantine"),
        [(f"file:{delivery.path}/ratings.csv", *row) for row in rejected],
    )


def test_strict_mode_reports_first_invalid_line_and_publishes_nothing(
    spark, delivery, tmp_path
):
    with pytest.raises(RejectedLineError, match="ratings.csv, line 3"):
        ingest(spark, delivery, formats.RATINGS_CSV, f"{tmp_path}/out", strict=True)
    assert find_latest_version(spark, f"{tmp_path}/out") is None


def test_lines_are_numbered_across_input_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "200",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    line_counts = (500, 3, 4)
    for n in line_counts:
        (tmp_path / f"{n}.txt").write_text(
            "".join(f"{line_no}\n" for line_no in range(1, n + 1))
        )
    numbered_df = add_line_numbers(TextFiles(str(tmp_path)).scan(spark.read))
    assert_rows_equal(
        numbered_df.select("line_no", "line"),
        [(no, str(no)) for n in line_counts for no in range(1, n + 1)],
    )


@pytest.mark.parametrize(
    "encoding, titles", [("ISO-8859-1", [("Café (1999)",)]), ("UTF-8", [])]
)
def test_non_utf8_text_is_decoded_or_rejected(spark, tmp_path, encoding, titles):
    (tmp_path / "movies.dat").write_bytes("1::Café (1999)::Drama\n".encode("latin-1"))
    files = TextFiles(f"{tmp_path}/movies.dat", encoding)
    assert_rows_equal(
        ingest(spark, files, formats.MOVIES_DAT, f"{tmp_path}/out").select("title"),
        titles,
    )


def test_chunked_restore_preserves_archived_file_names_and_line_numbers(
    spark, made_up_store, tmp_path
):
    lines_df = read_archived_lines(spark, made_up_store, "csv", "ratings")
    files = restore_files(lines_df, f"{tmp_path}/in", piece_lines=100)
    assert len(list(tmp_path.glob("in/part-*"))) > 10
    ingested_df = ingest(spark, files, formats.RATINGS_CSV, f"{tmp_path}/out")
    assert_matches_sql(
        ingested_df.drop("file_name", "line_no"), INGEST_RATINGS_CSV, made_up_store
    )
    rejected_df = (
        lines_df.join(ingested_df, "line_id", "left_anti")
        .filter(f"line != '{HEADER}'")
        .drop("line_id")
    )
    assert_rows_equal(
        require_latest_version(spark, f"{tmp_path}/out")
        .table("quarantine")
        .drop("reason"),
        collect_rows(rejected_df),
    )
    with pytest.raises(OSError, match="should hold"):
        ingest(
            spark,
            replace(files, n_lines=files.n_lines + 1),
            formats.RATINGS_CSV,
            f"{tmp_path}/out",
        )


def test_embedded_newlines_and_byte_order_marks_do_not_affect_other_rows(
    spark, tmp_path
):
    # Synthetic lines, deliberately corrupted.
    raw_lines = ["\ufeff1,1,1,1", "2,2,2,2\r\n9,9,1,9", "3,3,3,3,%0A\r\n\t", "4,4,4,4"]
    store = write_store(
        tmp_path,
        {
            "rating_lines": [
                (10 * n, "a.csv", n, line) for n, line in enumerate(raw_lines, 1)
            ]
        },
    )
    assert_rows_equal(
        ingestion.ingest_ratings_csv(spark, store),
        [(30, 3, 3, 3.0, 3), (40, 4, 4, 4.0, 4)],
    )


def test_unencodable_lines_are_quarantined(spark, tmp_path):
    lines = [
        (1, "movies", "語.dat", 1, "1::Café::Drama"),
        (2, "movies", "語.dat", 2, "2::語 + 1::Drama"),
    ]
    store = write_store(tmp_path, {"dat_lines": lines})
    movies_df = ingestion.ingest_movies_dat(
        spark, store, f"{tmp_path}/out", "ISO-8859-1"
    )
    assert_rows_equal(movies_df.select("title"), [("Café",)])
    quarantine_df = require_latest_version(spark, f"{tmp_path}/out").table("quarantine")
    assert_rows_equal(quarantine_df, [("語.dat", 2, "unencodable", "2::語 + 1::Drama")])


def test_jobs_run_on_ingestion_output(spark, made_up_store, tmp_path):
    ingestion.ingest_ratings_dat(spark, made_up_store, str(tmp_path))
    split = Split.hashed(
        [Rating(*row[1:]) for row in run_sql(INGEST_RATINGS_DAT, made_up_store)[0]]
    )
    assert_rows_equal(
        preparation.user_sequences(spark, str(tmp_path)).select("user_id", "items"),
        split.sequences.items(),
    )


def test_release_is_published_atomically_and_readable_as_store(spark, tmp_path):
    files = {
        "ratings.csv": f"{HEADER}\n1,1,4,9\n2,1,3,9\n1,3,5,9",
        "movies.csv": "1,First (1999),A|B\n1,Second,C\n2,Unrated,\n4,Unlinked,A",
        "tags.csv": "1,4,fun,9\nbroken",
        "links.csv": "1,007,\n1,008,8",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    store = f"{tmp_path}/store"
    command = ["publish", "--input", str(tmp_path), "--output", store]
    with stopping(), pytest.raises(Stopped):
        cli.main(command)
    assert find_latest_version(spark, store) is None
    cli.main(command)
    expected = [
        (1, "First (1999)", 1999, ["A", "B"], "007", None, 2, 0, 3.5, "ok"),
        (2, "Unrated", None, [], None, None, 0, 0, None, "unused"),
        (3, None, None, None, None, None, 1, 0, 5.0, "no_movie"),
        (4, "Unlinked", None, ["A"], None, None, 0, 1, None, "no_link"),
    ]
    assert_rows_equal(require_latest_version(spark, store).table("id_check"), expected)
    quarantine_df = require_latest_version(spark, store).table("quarantine")
    assert_rows_equal(
        quarantine_df, [(f"file:{tmp_path}/tags.csv", 2, "bad_fields", "broken")]
    )
    movies_df = read_table(spark, store, "movies")
    assert_rows_equal(
        movies_df,
        [(1, "First (1999)", "A|B"), (2, "Unrated", ""), (4, "Unlinked", "A")],
    )
    assert_rows_equal(read_table(spark, store, "movie_tags"), [(1, 4, "fun", 9)])


def test_export_does_not_overwrite_unrelated_data(spark, made_up_store, tmp_path):
    (tmp_path / "ratings").mkdir()
    with pytest.raises(FileExistsError):
        export_ratings_csv(spark, made_up_store, str(tmp_path))


def test_export_writes_each_line_once_in_order_after_reruns_and_interruptions(
    spark, configure, made_up_store, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    export_dir = tmp_path / "export"
    for _ in range(2):
        lines = [
            row.line
            for row in export_ratings_csv(spark, made_up_store, str(export_dir))
            .orderBy("line_no")
            .collect()
        ]
    with mock.patch.object(export, "rename", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        export_ratings_csv(spark, made_up_store, str(export_dir))
    files = [
        path.read_text("utf-8").splitlines()
        for path in sorted(export_dir.glob("ratings/*.csv"))
    ]
    assert len(files) > 1 and all(file[0] == HEADER for file in files)
    assert [line for file in files for line in file[1:]] == lines

    options = "--rank 3 --iterations 2 --reg 0.2 --seed 1 --min-similarity 0.1 --variant single_pass".split()
    cli.main(
        [
            "experiment",
            "strict",
            "--input",
            str(export_dir),
            "--output",
            f"{tmp_path}/run",
            *options,
        ]
    )
    report_df = require_latest_version(spark, f"{tmp_path}/run").table("report")
    settings_df = report_df.select(
        "n_train",
        "model_rank",
        "iterations",
        "reg",
        "seed",
        "min_similarity",
        "variant",
    )
    # The store's only negative timestamp is exported unchanged, but the file format does not allow signed values.
    assert_rows_equal(
        require_latest_version(spark, f"{tmp_path}/run/input")
        .table("quarantine")
        .select("line"),
        [("4,901,3.25,-5",)],
    )
    assert_rows_equal(
        settings_df,
        [((7 * (len(lines) - 1) + 5) // 10, 3, 2, 0.2, 1, 0.1, "single_pass")],
    )


def test_files_without_timestamps_require_untimed_format(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text(
        "who,what,stars\n1,1,4\n1,2,3\nwho,what,stars\n2,1,5,x\n2,2"
    )
    (tmp_path / "b.csv").write_text("3,1,4\n3,2,2\n3,1,4\nwho,what,stars")
    command = f"experiment global --input {tmp_path} --pattern *.csv --output {tmp_path}/run --iterations 1".split()
    with pytest.raises(SystemExit):
        cli.main(command)
    assert "no line of" in capsys.readouterr().err
    cli.main([*command, "--format", "untimed"])
    assert "elapsed_seconds" in capsys.readouterr().out
    assert cli.read_line_counts(spark, f"{tmp_path}/run") == {
        "n_accepted": 4,
        "n_header": 4,
        "n_rejected": 2,
    }


@pytest.mark.parametrize(
    "command",
    [
        "run dataset_summary --data x --rank 3",
        "ingest users --input x --output y",
        "run user_rmse --data x --reg 0",
        "experiment strict --format untimed --input x --output y",
    ],
)
def test_cli_reports_invalid_arguments(command, capsys):
    with pytest.raises(SystemExit):
        cli.main(command.split())
    assert "error:" in capsys.readouterr().err
