"""Readers see a release of the warehouse whole or not at all."""

from __future__ import annotations

import pytest

from starlight.plans import releases
from starlight.plans.warehouse import read_sources
from starlight.session import fresh_folder
from tests.conftest import data_dir


def test_a_failed_or_stopped_release_leaves_the_last_good_one(spark, monkeypatch):
    uri, sources = fresh_folder(spark, "releases"), read_sources(spark, data_dir("sf0.001"))
    few = sources._replace(arrivals=sources.arrivals.where("i94mon = 1"))
    assert releases.visible_release(spark, uri) is None
    assert {r["visible_release"] for r in releases.visible_rows(spark, uri).collect()} == {None}

    releases.publish_release(spark, few, uri, 1)
    first = releases.visible_rows(spark, uri).collect()
    assert {r["visible_release"] for r in first} == {1} and all(r["visible_rows"] > 0 for r in first)

    report = releases.publish_release(spark, sources._replace(arrivals=sources.arrivals.where("false")), uri, 2)
    assert not report.where("table_name = 'immigration_fact'").first()["passed"]
    assert releases.visible_rows(spark, uri).collect() == first

    # A stop while tables are written, and one just before the switch.
    for name in ("build_tables", "switch_to"):
        with monkeypatch.context() as stopped:
            def stop(*args, **kwargs):
                raise OSError("stopped")

            stopped.setattr(releases, name, stop)
            with pytest.raises(OSError):
                releases.publish_release(spark, few, uri, 3)
        assert releases.visible_rows(spark, uri).collect() == first


def test_readers_can_go_back_to_an_earlier_release(spark):
    uri = fresh_folder(spark, "releases")
    for number, folder in [(1, "a"), (2, "b"), (1, "a")]:
        releases.switch_to(spark, uri, number, folder)
        assert releases.visible_release(spark, uri) == (number, f"{uri}/{folder}")
