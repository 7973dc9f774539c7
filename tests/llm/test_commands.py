"""End-to-end tests for every LLM command. All test data is synthetic."""

import shlex

import pytest

from signalyard import cli
from signalyard.cli.parser import iter_public_functions
from signalyard.llm import commands
from signalyard.llm.url_filter import parse_site_rules
from signalyard.session import scoped_settings
from tests.llm.corpus import generate_text
from tests.support import collect_rows, write_parquet

TEXT = generate_text(6, 1)

# (command line, SQL expression over the result, expected values in ascending order)
COMMANDS = [
    (
        "score-quality {0}/docs {0}/labels --trees 30",
        "if(accepted, doc_id, 0)",
        [0, 1, 2],
    ),
    ("drop-near-copies {0}/docs --threshold 0.9", "doc_id", [1, 3]),
    ("cut-repeats {0}/docs", "size(removed_sentences)", [0, 0, 6]),
    ("find-leaks {0}/docs {0}/items", "size(leaks)", [0, 1, 1]),
    ("mask-personal-data {0}/docs", "size(replaced_kinds)", [0, 0, 1]),
    ("scan-licenses {0}/docs --max-risk 0.1", "if(allowed, doc_id, 0)", [0, 1, 3]),
    ("filter-urls {0}/docs --rules {0}/rules", "verdict", ["allow", "allow", "block"]),
    ("mix-sources {0}/docs --weights b=1 --epochs 9", "min(doc_id) * max(rate)", [81]),
    (
        "format-preferences {0}/turns --turn-start '' --turn-end .",
        "prompt",
        ["user\nhi.\n"],
    ),
    ("search-vectors {0}/vectors {0}/vectors --k 1 --scale 2", "score", [8, 16]),
]


@pytest.fixture(scope="module")
def files(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("files")
    docs = [
        (1, TEXT, "a", "x://a.org/en"),
        (2, f"{TEXT} MIT license", "a", "x://a.org/de"),
    ]
    tables = {
        "docs": (
            "doc_id bigint, text string, source string, url string",
            [*docs, (3, "192.0.2.1", "b", None)],
        ),
        "labels": ("doc_id bigint, quality int", [(1, 1), (2, 1), (3, 0)]),
        "items": ("item_id bigint, text string", [(1, TEXT)]),
        "turns": (
            "pair_id int, preferred boolean, turn int, role string, text string",
            [(1, preferred, 0, "user", "hi") for preferred in (True, False)],
        ),
        "vectors": ("vec_id int, embedding array<float>", [(1, [1.0]), (2, [2.0])]),
    }
    for name, (schema, rows) in tables.items():
        write_parquet(data_dir / name, schema, rows)
    (data_dir / "rules").write_text("# German pages\nblock  ORG/de\n\n")
    return data_dir


@pytest.mark.parametrize(
    ("line", "column", "values"), COMMANDS, ids=lambda param: str(param)[:18]
)
def test_command(spark, files, line, column, values):
    with scoped_settings(spark, {"spark.signalyard.pii.secret": "made up"}):
        result = cli.execute(
            spark, cli.parse_command_line(shlex.split(line.format(files)), [commands])
        )
    assert [value for (value,) in collect_rows(result.selectExpr(column))] == values


def test_every_command_is_tested():
    command_names = {command.__name__ for command in iter_public_functions(commands)}
    assert command_names == {line.split()[0].replace("-", "_") for line, *_ in COMMANDS}


def test_rejects_invalid_site_rule():
    with pytest.raises(ValueError, match="not a site rule"):
        parse_site_rules("deny example.com")
