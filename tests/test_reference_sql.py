"""Every report with reference SQL returns the same rows as that SQL in DuckDB."""

import pytest

from cadenza import reports
from cadenza.plans import sql

from compare import assert_same, duck, folder

DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request):
    return request.param, duck(folder(request.param))


@pytest.mark.parametrize("name", sql.names())
def test_report_matches_sql(spark, dataset, name):
    sf, con = dataset
    df = getattr(reports, name)(spark, folder(sf))
    assert_same(df, con, sql.load(name))
