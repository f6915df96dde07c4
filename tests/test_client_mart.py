"""The client mart that follows the payment store."""

import datetime as dt
import glob
from decimal import Decimal

import pytest

from paylens import jobs
from paylens.plans import changes_sql, client_mart
from tests.compare import assert_matches_sql

AS_OF = dt.date(2024, 6, 30)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_mart_equals_one_rebuilt_in_full(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    assert_matches_sql(jobs.client_mart_refresh(spark, source_dir), source_dir, changes_sql.CLIENT_MART_REFRESH_SQL)


def payment(number, client, day, amount, status="completed"):
    """A made-up payment."""
    return (f"TXN{number}", client, dt.datetime.fromisoformat(day) if day else None, "EUR", "HUF", Decimal(amount), None, None, Decimal("0.01"), status)


def written_months(folder, version):
    return sorted(path.rsplit("=", 1)[1] for path in glob.glob(f"{folder}/rows/batches={version}/month_start=*"))


def test_price_list_key_ignores_order(spark):
    fees = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "corridor string, markup double")
    assert client_mart.price_list_key(fees) == client_mart.price_list_key(fees.orderBy("markup", ascending=False))
    assert client_mart.price_list_key(fees) != client_mart.price_list_key(fees.where("corridor = 'a'"))
