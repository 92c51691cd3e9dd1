"""End-to-end tests for the pipeline and its downstream jobs, mostly run through the CLI."""

import json

import pytest

from shelfcast.cli import main
from shelfcast.functions.times import shift_month
from shelfcast.operators.master import prepare_master_inputs
from shelfcast.queries.catalogue import load_reference_sql
from shelfcast.queries.inputs import create_landing_folder
from tests.support import run_sql

ERROR_METRIC_COLUMNS = [
    "val_mape_naive",
    "bt_mape_naive",
    "val_mape_selected",
    "bt_mape_selected",
    "goal_met",
]


@pytest.fixture(scope="module")
def standardised_extract(shop):
    def standardise(value):
        stripped = value.strip() if isinstance(value, str) else value
        return None if stripped in ("nan", "None", "") else stripped

    return [
        tuple(map(standardise, row)) for row in expected_query_rows(shop, "master_join")
    ]


def expected_query_rows(shop, query_name):
    return run_sql(shop, load_reference_sql(query_name))[1]


def test_foreign_key_violations_fail_run_before_load(
    spark, broken_shop, tmp_path, capsys
):
    assert (
        main(
            [
                "run",
                "--input",
                create_landing_folder(spark, broken_shop),
                "--output",
                str(tmp_path),
            ]
        )
        == 1
    )
    assert capsys.readouterr().out.count("NULL") == 12
    assert {path.name for path in tmp_path.iterdir()} == {"profile", "transform_log"}


@pytest.mark.parametrize(
    "options, message",
    [
        ([], "lacks category_translation.csv"),
        (["--mode", "monthly"], "there is no drop folder"),
        (["--val-end", "2017-01-01"], "lies before train_end"),
    ],
)
def test_invalid_arguments_exit_with_single_line_error(
    spark, tmp_path, capsys, options, message
):
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "run",
                "--input",
                f"{tmp_path}/misspelt",
                "--output",
                str(tmp_path),
                *options,
            ]
        )
    (error_line,) = capsys.readouterr().err.splitlines()
    assert message in error_line
