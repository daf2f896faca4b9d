"""Tests for the command-line interface."""

import pytest

from nextbuy.llm.__main__ import main


def test_writes_full_result_of_named_query(spark, data_root, tmp_path):
    main(["quality_verdicts", str(data_root / "sf0.001"), str(tmp_path / "verdicts")])
    assert spark.read.parquet(str(tmp_path / "verdicts")).count() == 200


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["no_such_query", "data", "output"])
