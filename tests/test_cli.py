"""End-to-end tests for the CLI commands, from argument parsing to stored output."""

from datetime import timedelta

import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tidemill import cli
from tidemill.ads import sql as ads_sql
from tidemill.cars import speed_layer
from tidemill.cars import sql as cars_sql
from tidemill.commands.discovery import get_public_functions
from tidemill.commands.tables import QUERIES
from tidemill.devices import sql as devices_sql
from tidemill.games import sql as games_sql
from tidemill.sinks.database import DatabaseTable
from tidemill.sources.connectors import read_location

AVAILABLE_NOW_ARGS = ["--trigger", "available-now"]

# These commands only forward their arguments to a job. Each job's results are covered by its package's tests.
STREAMING_COMMANDS = [
    "feeds count {inbox} {output} --console",
    "feeds top-words {inbox} {output} --words 1",
    "feeds count-windows feed:{tables}#words {output} --time sent_at --mode update",
    "feeds people {inbox} {output}",
    "devices type-averages {readings} {output}",
    "devices strong-signals {readings} {output} --above 5",
    "devices alarms {readings} {tables}/device_types.parquet {output}",
    "devices export {readings} {output}/store {output}",
    "cars intake {tables} {tables}/car_brands.parquet {output}",
    "ads limit-claims {tables} {output}",
    "ads store-events {tables} {output}",
    "ads hourly-stats {tables} {output}",
    "ads reach {tables} {output} --error 0.05",
    "ads attribute-clicks {tables} {output} --seconds 60",
    "ads balances {tables} {output}",
    "text track-cooccurrence {tables} {output} --reach 2",
    "games remember {tables} {output} --days 1",
    "games scoreboard {tables} {output}",
]
BATCH_COMMANDS = [
    "feeds count-at-rest {inbox} {output}",
    "feeds audit-watermark {tables}",
    "devices ask {readings} {output}",
    "cars repair {tables}/car_facts.parquet {output} sync-1.4",
    "cars as-of {tables}/car_facts.parquet 2024-03-15 {output}",
    "ads settle {tables} {output} --screened",
    "ads predict-clicks {tables} {output}",
    "text decompose {tables} {output} --rank 3",
    "text find-topics {tables} {output} --rank 3",
    "models sense-vectors {tables} {output} --passes 1",
    "models improve {tables} {output} --steps 1",
    "models softmax {tables} {output}",
    "models tag-names {tables} {output}",
    "models sentiment {tables} {output} --hashed-words 64",
    "models retrain {tables} {output}",
    "models compare {tables} {output} --passes 1",
    "games policy {tables} {output} --tolerance 100",
    "games fit-q-function {tables} {output}",
]


@pytest.fixture
def tidemill(spark):
    def run_cli(*args, expected_exit_code: int = cli.SUCCEEDED) -> None:
        assert (
            cli.run(
                spark, cli.build_parser().parse_args(["--show", "0", *map(str, args)])
            )
            == expected_exit_code
        )

    return run_cli


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "first.txt").write_text("dog owl\ndog\n")
    return tmp_path / "inbox"


def test_all_commands_and_queries_have_docstrings():
    commands = [
        command
        for module in cli.COMMAND_GROUPS.values()
        for command in get_public_functions(module).values()
    ]
    assert all(function.__doc__ for function in [*commands, *QUERIES.values()])


@pytest.mark.parametrize(
    "command",
    STREAMING_COMMANDS + BATCH_COMMANDS,
    ids=lambda command: "-".join(command.split()[:2]),
)
def test_command_runs_job_and_prints_rows(
    tidemill, odd_tables, inbox, output, capsys, command
):
    locations = {
        "tables": odd_tables,
        "inbox": inbox,
        "output": output,
        "readings": f"feed:{odd_tables}#device_socket",
    }
    args = [arg.format(**locations) for arg in command.split()]
    tidemill(
        "--show",
        1,
        *args,
        *(AVAILABLE_NOW_ARGS if command in STREAMING_COMMANDS else []),
    )
    header, *rows = (
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    )
    assert header and rows


def test_streaming_count_logs_progress_and_is_queryable_with_sql(
    spark, tidemill, inbox, tmp_path, output, capsys
):
    tidemill(
        "--progress",
        tmp_path / "log",
        "feeds",
        "count",
        inbox,
        output,
        *AVAILABLE_NOW_ARGS,
    )
    tidemill(
        "--show",
        1,
        "tables",
        "sql",
        "SELECT word FROM counts WHERE word_count = 2",
        f"counts={output}",
    )
    assert "dog" in capsys.readouterr().out
    assert ("progress", 2) in collect_sorted_rows(
        read_location(spark, str(tmp_path / "log")), "event", "input_rows"
    )


def test_backlog_is_read_in_rate_limited_batches_with_logged_offsets(
    spark, tidemill, inbox, tmp_path, output
):
    for name in ("second", "third"):
        (inbox / f"{name}.txt").write_text("cat\ncat\n")
        tidemill(
            "--progress",
            tmp_path / "log",
            "--files-per-trigger",
            1,
            "feeds",
            "people",
            inbox,
            output,
            *AVAILABLE_NOW_ARGS,
        )
    triggers = (
        read_location(spark, str(tmp_path / "log"))
        .filter("input_rows > 0")
        .orderBy("trigger_no")
        .collect()
    )
    sources = [trigger.sources[0] for trigger in triggers]
    assert [source.input_rows for source in sources] == [
        2,
        2,
        2,
    ] and "FileSink" in triggers[0].sink.description
    assert [source.start_offset for source in sources] == [
        None,
        *(source.end_offset for source in sources[:-1]),
    ]


def test_count_windows_accepts_length_slide_and_delay_options(
    spark, tidemill, inbox, output
):
    options = ["--length", "3 minutes", "--slide", "1 minute", "--delay", "1 minute"]
    tidemill("feeds", "count-windows", inbox, output, *options, *AVAILABLE_NOW_ARGS)
    dog_counts = collect_sorted_rows(
        read_location(spark, output).filter("word = 'dog'"),
        "window_start",
        "window_end",
        "word_count",
    )
    assert [(end - start, count) for start, end, count in dog_counts] == [
        (timedelta(minutes=3), 2)
    ] * 3


def test_failure_prints_error_and_returns_failed_exit_code(
    tidemill, tmp_path, output, capsys
):
    tidemill(
        "feeds", "count", tmp_path / "missing", output, expected_exit_code=cli.FAILED
    )
    assert "missing" in capsys.readouterr().err


def test_keyboard_interrupt_stops_stream(spark, tidemill, inbox, output, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(cli.StreamingQuery, "isActive", property(raise_interrupt))
    tidemill("devices", "count", inbox, output, expected_exit_code=cli.INTERRUPTED)
    assert not spark.streams.active


def test_device_logs_are_loaded_and_reported(spark, tidemill, inbox, output):
    (inbox / "second.txt").write_text("d1\tcar\t3\t2024-1-1\nd2\tcar\t5\t2024-2-30\n")
    tidemill("devices", "load", inbox, output, "--strict-dates")
    tidemill("devices", "report", inbox, output, "--strong", 4)
    assert collect_sorted_rows(
        read_location(spark, f"{output}/readings"), "device"
    ) == [("d1",)]
    assert collect_sorted_rows(read_location(spark, f"{output}/types")) == [
        ("car", 2, 4.0, 1)
    ]


def test_device_count_reads_from_stored_feed(spark, tidemill, odd_tables, output):
    tidemill(
        "devices",
        "count",
        f"feed:{odd_tables}#device_socket",
        output,
        *AVAILABLE_NOW_ARGS,
    )
    assert_same_rows(
        read_location(spark, output), run_sql(devices_sql.DEVICE_COUNTS, odd_tables)
    )


def test_car_pipeline_runs_end_to_end(spark, tidemill, odd_tables, tmp_path):
    brands_path = f"{odd_tables}/car_brands.parquet"
    dir_names = ["facts", "views", "trained", "routes", "queue"]
    facts_dir, views_dir, training_dir, routes_dir, queue_dir = (
        str(tmp_path / name) for name in dir_names
    )
    tidemill("cars", "load", f"{odd_tables}/car_facts.parquet", facts_dir)
    tidemill("cars", "refresh", facts_dir, brands_path, views_dir)
    assert_same_rows(
        read_location(spark, f"{views_dir}/summary"),
        run_sql(cars_sql.TRAINING_SUMMARY, odd_tables),
    )

    tidemill("cars", "train", facts_dir, brands_path, training_dir)
    options = [
        "--topics",
        "cars_dealer",
        "--threshold",
        1,
        "--database",
        "table:scores",
    ]
    tidemill(
        "cars",
        "predict",
        odd_tables,
        brands_path,
        f"{training_dir}/models",
        routes_dir,
        *options,
        *AVAILABLE_NOW_ARGS,
    )
    scores = DatabaseTable(spark, "table:scores").read("message_id")
    assert collect_sorted_rows(scores, "listing", "route") == [
        (None, "review"),
        ("R1", "review"),
        ("gone", "review"),
    ]
    tidemill("cars", "review-queue", facts_dir, routes_dir, queue_dir)
    assert collect_sorted_rows(
        read_location(spark, queue_dir), "listing", "reason"
    ) == [("gone", "low_confidence")]
    tidemill("cars", "retrain", facts_dir, brands_path, routes_dir, training_dir)
    assert collect_sorted_rows(
        read_location(spark, f"{training_dir}/models/catalog/version=1"), "brand"
    ) == [("Alfa",), ("Beta",)]


def test_speed_layer_tables_are_readable_without_active_streams(
    spark, tidemill, odd_tables, tmp_path, capsys
):
    batch_dir, speed_dir, serving_dir = (
        str(tmp_path / name) for name in ("batch", "speed", "serving")
    )
    tidemill("cars", "serve-listings", odd_tables, serving_dir, *AVAILABLE_NOW_ARGS)
    expected = run_sql(cars_sql.LIVE_LISTINGS, odd_tables)
    assert_same_rows(
        speed_layer.read_serving_listings(spark, serving_dir).select(
            *expected.column_names
        ),
        expected,
    )

    tidemill(
        "cars",
        "batch-totals",
        f"{odd_tables}/car_facts.parquet",
        "2024-03-15",
        batch_dir,
    )
    tidemill(
        "cars", "speed-totals", odd_tables, "2024-03-15", speed_dir, *AVAILABLE_NOW_ARGS
    )
    tidemill(
        "cars",
        "batch-totals",
        f"{odd_tables}/car_facts.parquet",
        "2024-03-22",
        batch_dir,
        "--speed-view",
        speed_dir,
    )
    tidemill("--show", 100, "cars", "merged-totals", batch_dir, speed_dir)
    assert capsys.readouterr().out.count("|2024-03-") == len(
        run_sql(cars_sql.FACT_TOTALS, odd_tables)
    )


def test_ratings_update_incrementally(spark, tidemill, odd_tables, output):
    for end_date in ("2024-03-10", "2024-03-31"):
        tidemill("ads", "update-ratings", odd_tables, end_date, output)
    assert_same_rows(
        read_location(spark, output).drop("rated_until"),
        run_sql(ads_sql.UPDATED_RATINGS, odd_tables),
    )


def test_index_supports_ad_hoc_phrase_search(tidemill, odd_tables, output, capsys):
    tidemill("text", "build-index", odd_tables, output)
    tidemill("--show", 5, "text", "find", output, "SOLO!", "nowhere")
    assert "|SOLO!|1|4|1|1|" in capsys.readouterr().out.replace(" ", "")


def test_word_vectors_accepts_method_and_dimensions_options(
    spark, tidemill, odd_tables, output
):
    tidemill(
        "models",
        "word-vectors",
        odd_tables,
        output,
        "--method",
        "glove",
        "--dimensions",
        6,
        "--passes",
        2,
    )
    assert {
        len(vector)
        for (vector,) in collect_sorted_rows(
            read_location(spark, f"{output}/vectors"), "vector"
        )
    } == {6}
    assert read_location(spark, f"{output}/losses").count() == 2


def test_runs_query_by_name(spark, tidemill, odd_tables, output):
    tidemill("tables", "query", "stacked_states", odd_tables, "--output", output)
    assert_same_rows(
        read_location(spark, output), run_sql(games_sql.FRAME_STACKS, odd_tables)
    )
    tidemill(
        "tables", "query", "no_such_query", odd_tables, expected_exit_code=cli.FAILED
    )
