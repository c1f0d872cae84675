"""Late messages and arrival-hour delays against a brute-force Python version."""

import datetime
import json
import math
import os
import re

import pandas as pd
import pytest

from policyflow.plans import catalog

EVENT_TIME = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?")


def _brute_force(folder):
    msgs = pd.read_parquet(os.path.join(folder, "policy_messages.parquet"))
    rows = []
    for part, off, ts, value in zip(msgs["partition"], msgs["offset"], msgs["timestamp"], msgs["value"]):
        arrival = pd.Timestamp(ts).tz_convert("UTC").to_pydatetime()
        obj, event = None, None
        try:
            obj = json.loads(bytes(value).decode("utf-8")) if value is not None else None
        except (ValueError, UnicodeDecodeError):
            obj = None
        if isinstance(obj, dict):
            text = obj.get("timestamp")
            if isinstance(text, str) and EVENT_TIME.fullmatch(text):
                event = datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)
        delay = (arrival - event).total_seconds() if event else None
        rows.append((int(part), int(off), arrival, isinstance(obj, dict), event, delay))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_messages(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    want = {(p, o): round(delay, 6) for p, o, _, _, ev, delay in _brute_force(d) if ev and delay > 3600}
    got = {(r["partition"], r["offset"]): round(r["Retraso_Segundos"], 6)
           for r in catalog.late_messages(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delay_by_hour(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    hours = {}
    for _, _, arrival, is_obj, ev, delay in _brute_force(d):
        h = arrival.replace(minute=0, second=0, microsecond=0)
        s = hours.setdefault(h, [0, 0, []])
        s[0] += 1
        s[1] += 0 if is_obj else 1
        if ev:
            s[2].append(delay)
    got = {r["Hora"].replace(tzinfo=None): r for r in catalog.message_delay_by_hour(spark, d).collect()}
    assert len(got) == len(hours)
    for h, (n, bad, delays) in hours.items():
        r = got[h.replace(tzinfo=None)]
        assert (r["Mensajes"], r["Malformados"], r["Con_Hora"]) == (n, bad, len(delays))
        if delays:
            assert math.isclose(r["Retraso_Promedio"], sum(delays) / len(delays), rel_tol=1e-9)
            assert math.isclose(r["Retraso_Maximo"], max(delays), rel_tol=1e-12)
