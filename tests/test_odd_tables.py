"""Every report and registry job runs on the small tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import inspect
import os

import pytest

from tradeloom.plans import registry_jobs, trade_reports

ODD = os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def jobs(module):
    return [
        (module, name)
        for name, fn in inspect.getmembers(module, inspect.isfunction)
        if fn.__module__ == module.__name__ and not name.startswith("_")
    ]


@pytest.mark.parametrize("module,name", jobs(trade_reports) + jobs(registry_jobs), ids=lambda x: getattr(x, "__name__", x))
def test_runs_on_odd_tables(spark, module, name):
    df = getattr(module, name)(spark, ODD)
    assert df.count() >= 0
    assert len(df.columns) == len(set(df.columns))
