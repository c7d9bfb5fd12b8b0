"""Sessions are shuffled once, before they grow into many cells; merging the cells moves none of them."""

from __future__ import annotations

import os

from shoplens.operators import cells
from shoplens.sources import tables as T
from tests.conftest import data_root


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(")


def test_merging_cells_moves_no_cell(spark):
    sessions = T.sessions(spark, os.path.join(data_root(), "sf0.001"))
    assert shuffles(cells.upsert_cells(cells.sessions_to_cells(sessions))) == 1


def test_rebuilding_sessions_moves_no_cell(spark):
    sessions = T.sessions(spark, os.path.join(data_root(), "sf0.001"))
    assert shuffles(cells.cells_to_sessions(cells.sessions_to_cells(sessions))) == 1
