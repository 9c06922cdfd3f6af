"""Devices that days have in common."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F
from logweave.plans import applog


def _check(found, devices):
    exact = {(a, b): (len(devices[a] | devices[b]), len(devices[a] & devices[b])) for a, b in itertools.combinations(sorted(devices), 2)}
    assert len(found) == len(exact)
    for r in found:
        either, both = exact[r.dt, r.other_dt]
        assert abs(r.either_est - either) <= 0.05 * either
        assert 0 <= r.both_est and abs(r.both_est - both) <= 0.05 * either


@pytest.mark.parametrize("which", ["small", "odd"])
def test_every_pair_of_days(spark, request, which):
    tables = request.getfixturevalue(which)
    devices = {r.dt: set(r.m) for r in applog._device_lines(spark, tables).groupBy("dt").agg(F.collect_set("mid").alias("m")).collect()}
    _check(applog.shared_devices_approx(spark, tables).collect(), devices)
