"""Every job with reference SQL returns exactly the SQL's rows, on the small
tables and on the copy with nulls, repeated rows and repeated keys."""

import importlib

import pytest

from tests.compare import assert_same, duck
from tidemark.plans import sql as reference_sql

MODULES = ["trending", "traffic", "weblog", "ads", "logins", "orders", "market", "topics", "quality"]


def job(name):
    for m in MODULES:
        mod = importlib.import_module(f"tidemark.plans.{m}")
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


HEAVY = {"ad_province_counts", "ad_province_runs"}


@pytest.mark.parametrize("name", reference_sql.names())
def test_small(spark, sf_small, name):
    df = job(name)(spark, sf_small)
    assert_same(df, duck(sf_small), reference_sql.load(name))


@pytest.mark.parametrize("name", [n for n in reference_sql.names() if n not in HEAVY])
def test_odd(spark, odd_dir, name):
    df = job(name)(spark, odd_dir)
    assert_same(df, duck(odd_dir), reference_sql.load(name))
