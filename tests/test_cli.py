"""End-to-end tests for every CLI command. All input files are synthetic."""

import shlex

import numpy as np
import pytest

from signalyard import cli
from signalyard.cli.parser import iter_public_functions
from signalyard.sources.tables import SCHEMAS
from tests.reports import IP_RANGES, make_location_write, make_report_json
from tests.support import assert_same_rows, at, collect_rows, write_parquet, write_table

STREAM_ARGS = "{out}/output {out}/checkpoint --once"

# (command line, expected row count)
COMMANDS = [
    ("word-count {files}/words", 4),
    ("sort-integers {files}/edges", 8),
    ("log-traffic {files}/words", 1),
    ("check-storage {files}/words {out}/copy", 1),
    ("read-records {files}/table --reader-schema 'label int'", 40),
    ("json-sql {files}/json --statement 'SELECT record:a FROM records'", 1),
    ("csv-sql {files}/csv --statement 'SELECT sum(n) FROM records'", 1),
    ("load-table loaded {files}/words --location {out}/table", 3),
    ("upsert-sales {files}/table {out}/sales --product label --quantity guess", 2),
    ("import-users {files}/users {out}/users {out}/checkpoint --once", 1),
    ("scan-cells {files}/scan name", 1),
    ("rank-pages {files}/edges --iterations 2", 4),
    ("rank-vertices {files}/edges --iterations 2 --text-output {out}/ranks", 4),
    ("analyse-graph triangles {files}/edges", 4),
    ("cluster-graph {files}/edges --iterations 1", 4),
    ("partition-graph {files}/edges grid 4", 4),
    ("train-linear squared {files}/sparse --test-points {files}/sparse", 80),
    ("train-logistic {files}/dense --dense-width 2 --test-points {files}/dense", 80),
    ("train-tree-model classify {files}/sparse {out}/model --max-depth 2", 40),
    ("train-bayes {files}/sparse {out}/model", 40),
    ("gradient-descent {files}/dense --width 2 --iterations 1", 2),
    ("fit-glm {files}/table 'guess ~ label'", 40),
    ("cluster-points kmeans {files}/edges 2 6", 4),
    ("settle-centres {files}/dense 3 2", 2),
    ("decompose svd {files}/dense 3", 3),
    ("describe-columns similarity {files}/sparse --threshold 0.5", 1),
    ("mine-baskets {files}/words --min-share 0.6 --min-confidence 1", 1),
    ("classify-texts {files}/table {out}/model", 40),
    (
        "model-topics {files}/words --topics 2 --stop-word-file {files}/stop/lines.txt",
        6,
    ),
    ("find-synonyms {files}/words x --count 1", 1),
    ("train-recommender {files}/ratings {files}/movies {out}/model --iterations 1", 40),
    ("factorise-ratings factors {files}/ratings --iterations 1 --rank 2", 9),
    ("judge multiclass {files}/table --prediction guess", 3),
    ("judge-lists {files}/lists {files}/lists", 7),
    (f"stream-words {{files}}/words {STREAM_ARGS}", 4),
    (
        f"stream-sql {{files}}/words {STREAM_ARGS} --statement 'SELECT count(*) AS n FROM words'",
        1,
    ),
    (f"stream-sliding-words {{files}}/words {STREAM_ARGS} --file-format text", 8),
    (f"stream-running-words {{files}}/words {STREAM_ARGS}", 4),
    (f"stream-grep x {{files}}/words {{files}}/edges {STREAM_ARGS}", 1),
    (f"stream-events {{files}}/words {STREAM_ARGS} --late-by '1 hour'", 1),
    (f"stream-log-events {{files}}/reports {STREAM_ARGS}", 1),
    (
        f"stream-audience popular-tags {{files}}/words {STREAM_ARGS} --file-format text",
        35,
    ),
    (
        f"stream-clicks known-users {{files}}/views {STREAM_ARGS} --user-writes {{files}}/users",
        1,
    ),
    (f"stream-experiment {{files}}/csv {STREAM_ARGS}", 1),
    (f"stream-learn linear 2 {{files}}/dense {{files}}/dense {STREAM_ARGS}", 40),
    ("query degree_histogram {files}", 1),
]

# Columns to select and hand-computed expected rows for a subset of the commands.
EXPECTED_RESULTS = {
    "word-count": ("*", [("#tag", 1), ("x", 3), ("y", 2), ("z", 1)]),
    "sort-integers": ("*", list(enumerate([1, 1, 2, 2, 3, 3, 3, 4]))),
    "check-storage": ("*", [(7, 7, True)]),
    "json-sql": ("int(a)", [(1,)]),
    "csv-sql": ("*", [(3,)]),
    "upsert-sales": ("*", [(0, 20.0), (1, 19.0)]),
    "import-users": ("user_id, fname", [(7, "Ann Lee")]),
    "rank-pages": ("*", [("1", 0.575), ("2", 0.63875), ("3", 1.0), ("4", 0.575)]),
    "analyse-graph": ("*", [(1, 1), (2, 1), (3, 1), (4, 0)]),
    "train-logistic": ("count_if(label = prediction)", [(80,)]),
    "classify-texts": ("count_if(label = prediction)", [(40,)]),
    "model-topics": ("sort_array(collect_set(term))", [(("#tag", "x", "y"),)]),
    "find-synonyms": ("synonym_of, word", [("x", "y")]),
    "stream-words": ("word, word_count", [("#tag", 1), ("x", 3), ("y", 2), ("z", 1)]),
    "stream-sql": ("*", [(7,)]),
    "stream-grep": ("match_count", [(3,)]),
    "stream-events": ("event_count", [(3,)]),
    "stream-clicks": ("user_id, fname", [(7, "Ann Lee")]),
    "query": ("*", [(1, 2)]),
}
MULTI_STEP_COMMANDS = {
    "connection_quality",
    "hourly_top",
    "backfill_top",
    "load_reports",
}
MULTI_STEP_COMMANDS |= {
    "compact_store",
    "import_points",
    "put_cells",
    "count_cell_words",
}


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("files")
    noise = np.random.default_rng(1).random((40, 2))
    points = [(n % 2, x + n % 2, y) for n, (x, y) in enumerate(noise)]
    text_inputs = {
        "words": ["x y", "x y z", "x #tag"],
        "edges": ["1 2", "2 3", "3 1", "3 4"],
        "json": ['{"a": 1}', "{"],
        "csv": ["flag,n", "true,1", "false,2"],
        "sparse": [f"{label} 1:{x:.3f} 2:{y:.3f}" for label, x, y in points],
        "dense": [f"{label} {x} {y}" for label, x, y in points],
        "ratings": [f"{n % 5}::{n % 4}::{n % 3 + 1}::0" for n in range(40)],
        "movies": ["1::Title::Genre"],
        "views": ["/\t200\t1\t7", "/\t200\t1\t8"],
        "stop": ["Z  q"],
        "servers": ["192.0.2.1"],
    }
    for name, lines in text_inputs.items():
        (input_dir / name).mkdir()
        (input_dir / name / "lines.txt").write_text("\n".join(lines))
    invalid_server_report = make_report_json({"is_appa": 0, "svrip": "192.0.2.2"})
    parquet_inputs = {
        "table": (
            "doc_id bigint, text string, label int, guess double",
            [(n, f"word{n % 2}", n % 2, n % 3) for n in range(40)],
        ),
        "users": (SCHEMAS["user_writes"], [(1, at(0), 7, "Ann Lee", None, None)]),
        "scan": (
            "row_key string, cells string",
            [("7", '{"qualifier": "name", "value": "a"}')],
        ),
        "lists": ("user_id int, items array<int>, item int", [(1, [2, 3], 3)]),
        "reports": (
            SCHEMAS["conn_messages"],
            [(1, at(5), None, invalid_server_report)],
        ),
        "ranges": (SCHEMAS["ip_ranges"], IP_RANGES),
        "points": (SCHEMAS["location_points"], [make_location_write(1, 0, "City", 3)]),
    }
    for name, (schema, rows) in parquet_inputs.items():
        write_parquet(input_dir / name / "rows.parquet", schema, rows)
    return write_table(input_dir, "edge_lines", [(1, "1 2")])


@pytest.fixture
def run(spark, files, tmp_path):
    def run_command(line: str):
        return cli.execute(
            spark,
            cli.parse_command_line(shlex.split(line.format(files=files, out=tmp_path))),
        )

    return run_command


@pytest.mark.parametrize(
    ("line", "rows"), COMMANDS, ids=[c.split()[0] for c, _ in COMMANDS]
)
def test_command(run, line, rows):
    result_df = run(line)
    assert len(result_df.collect()) == rows
    if expected_result := EXPECTED_RESULTS.get(line.split()[0]):
        columns, expected_rows = expected_result
        assert_same_rows(
            collect_rows(result_df.selectExpr(*columns.split(", "))), expected_rows
        )


def test_word_count_splits_lines_only_on_line_feeds(run, tmp_path):
    (tmp_path / "text").write_bytes(b"a\rb c\r\nc")
    assert collect_rows(run("word-count {out}/text")) == [
        ("a\rb", 1),
        ("c", 1),
        ("c\r", 1),
    ]


def test_options_select_topic_mixtures_and_glm_summary(run):
    mixtures_df = run(
        "model-topics {files}/words --result mixtures --separator [#y] --iterations 1"
    )
    assert collect_rows(mixtures_df.drop("topic_shares")) == [(1, 1), (2, 2), (3, 2)]
    summary_df = run("fit-glm {files}/table 'guess ~ label' --summary")
    expected = [("intercept", 1.0, 38), ("label", -0.05, 38)]
    assert_same_rows(
        collect_rows(summary_df.select("term", "coefficient", "residual_df")), expected
    )


def test_every_command_is_tested():
    available_commands = {
        c.__name__
        for module in cli.COMMAND_MODULES
        for c in iter_public_functions(module)
    }
    assert available_commands == MULTI_STEP_COMMANDS | {
        line.split()[0].replace("-", "_") for line, _ in COMMANDS
    }


def collect_rankings(rankings_df):
    return collect_rows(
        rankings_df.select("point_time", "place_rank", "province", "invalid_count")
    )


def test_ingested_reports_appear_in_hourly_rankings(run):
    lookup_args = "{files}/servers {files}/ranges"
    run(
        "connection-quality {files}/reports {out}/store {out}/checkpoint --once "
        + lookup_args
    )
    assert collect_rankings(run("hourly-top {out}/store --now 2024-01-01T01:05")) == [
        (at(0), 1, "Wide", 1)
    ]
    run("load-reports {files}/reports {out}/store " + lookup_args)
    run("compact-store {out}/store {out}/compact")
    backfilled_df = run(
        "backfill-top {out}/compact '2024-01-01 08:00:00' '2024-01-02 08:00:00'"
    )
    assert collect_rankings(backfilled_df) == [(at(0), 1, "Wide", 1)]


def test_imported_points_can_be_ranked(run):
    run("import-points {files}/points {out}/store {out}/checkpoint --once")
    rankings_df = run("hourly-top {out}/store --imported --now 2024-01-01T09:00+08:00")
    assert collect_rankings(rankings_df) == [(at(0), 1, "P", 3)]


def test_counts_words_in_stored_cells(run):
    assert (
        run("put-cells {files}/users {out}/cells user_id f1 fname lname").count() == 1
    )
    counts_df = run("count-cell-words {out}/cells fname {out}/counts")
    assert collect_rows(counts_df) == [("Ann", 1), ("Lee", 1)]


@pytest.mark.parametrize(
    "line",
    ["", "query unknown tables", "stream-clicks bounce in out state", "rank-pages"],
)
def test_invalid_arguments_exit_before_spark_starts(line):
    with pytest.raises(SystemExit):
        cli.parse_command_line(line.split())


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.parse_command_line(["query", "--help"])
    assert "word_count\n    How often every word occurs" in capsys.readouterr().out
