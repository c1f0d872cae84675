"""Streaming jobs over an offline topic folder laid out from policy_messages."""

import pytest
from pyspark.sql import functions as F

from policyflow.operators import timing
from policyflow.plans import catalog
from policyflow.session import fresh_work_dir
from policyflow.sources import tables
from policyflow.sources.topic import write_segments


@pytest.fixture(scope="module")
def messages(spark, sf0001):
    return tables.policy_messages(spark, sf0001)


@pytest.fixture()
def work(spark):
    return fresh_work_dir(spark, "test-stream")


@pytest.fixture()
def topic(spark, messages, work):
    return write_segments(messages, f"{work}/topic", 4)


def _total(messages):
    return messages.count()


def test_stream_queries_from_catalog(spark, sf0001, messages):
    counts = catalog.stream_restart_from_checkpoint(spark, sf0001)
    assert counts.agg(F.sum("Registros")).first()[0] == _total(messages)


def test_event_time_windows_lose_only_late_events(spark, sf0001, messages):
    """Runs agree, and only events far behind their arrival may be dropped."""
    runs = [sorted(map(str, catalog.stream_event_time_windows(spark, sf0001).collect())) for _ in range(2)]
    assert runs[0] == runs[1]
    counted = sum(r["Eventos"] for r in catalog.stream_event_time_windows(spark, sf0001).collect())
    timed = timing.with_delay(messages).where("hora_evento is not null")
    assert timed.where("Retraso_Segundos <= 60").count() <= counted <= timed.count()
