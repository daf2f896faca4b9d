"""Test that the CLI dispatches to jobs and rejects missing or invalid arguments."""

import shlex

import pytest

from nextbuy import cli
from nextbuy.sources.stored import StoredTable
from tests import worked_example as example
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "line",
    [
        "",
        "publish 2015-08-11 2015-08-12 --serving somewhere",
        "delete-range somewhere createdate '2015-08-10 24:00:00' 2015-08-12",
        "--table orders=somewhere rank 1",
        "query no_such_query",
    ],
)
def test_invalid_arguments_exit_with_usage_error(line):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(shlex.split(line))
    assert exc_info.value.code == 2


def test_nightly_pipeline_runs_end_to_end(make_shop, tmp_path, capsys):
    shop = make_shop(**example.INPUT_TABLES)
    log_path = tmp_path / "log"
    serving_path = tmp_path / "serving"
    common_args = f"--data {shop.folder} --table candidate_log={log_path} --neighbours 2 --list-size 3"
    for command in (
        f"copy-table user_recs {serving_path}",
        f"generate --log {log_path} --at '{example.RUN_TIME}'",
        f"publish 2015-08-11 2015-08-12 {tmp_path} --serving {serving_path} --at '2015-08-11 03:00:00'",
        "rank 4",
    ):
        cli.main(shlex.split(f"{common_args} {command}"))
    assert_same_rows(
        StoredTable(shop.spark, str(serving_path)).read(), example.EXPECTED_SERVING_ROWS
    )
    assert "101,202" in capsys.readouterr().out
