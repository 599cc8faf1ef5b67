"""Plan shape of the detector, and reading delivered CSV files."""

from __future__ import annotations

import contextlib
import csv
import io
import os
import tempfile

import pytest

from nearpass.operators.filters import area_pings


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_scan_prunes_and_pushes(spark, sf0001):
    from nearpass.session import read_table

    plan = _plan(area_pings(read_table(spark, sf0001, "pings")))
    assert "PushedFilters: [" in plan and "EqualTo(type_of_mobile,Class A)" in plan
    assert "GreaterThanOrEqual(latitude," in plan and "LessThanOrEqual(longitude," in plan
    assert "destination" not in plan.split("ReadSchema:")[1].split("\n")[0]
