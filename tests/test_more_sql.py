"""Table-writing, keyed-merge and streaming jobs compared with the reference SQL of what they compute."""

import collections
import datetime as dt
import os

import duckdb
import pytest

from scoreflow.plans import games, text


def normal(row):
    out = []
    for v in row:
        if isinstance(v, dt.datetime) and v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if isinstance(v, float):
            v = round(v, 9)
        if isinstance(v, (bytes, bytearray, memoryview)):
            v = bytes(v)
        out.append(v)
    return tuple(out)


def test_profile_sorts_no_events(spark, small_dir):
    plan = games.profile_columns(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Sort [" not in plan and "Expand" not in plan
