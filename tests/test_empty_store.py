"""Every report and job also runs over a store without any rows."""

import inspect

import pytest

from cadenza import reports
from cadenza.sources.store import MORE_SCHEMAS, SCHEMAS, table_path

NAMES = [name for name, f in inspect.getmembers(reports, inspect.isfunction)
         if not name.startswith("_") and list(inspect.signature(f).parameters)[:2] == ["spark", "folder"]]


@pytest.fixture(scope="module")
def empty_store(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for table, schema in (SCHEMAS | MORE_SCHEMAS).items():
        spark.createDataFrame([], schema).write.parquet(table_path(folder, table))
    return folder


@pytest.mark.parametrize("name", NAMES)
def test_runs_without_rows(spark, empty_store, name):
    result = getattr(reports, name)(spark, empty_store)
    assert result.columns and len(result.collect()) <= 200  # audits and totals still list what they look at
