"""Silences equal the gaps between a device's messages, however the stream is cut."""

import datetime as dt

import pytest

from tidemark.operators import stream_dialect as sd
from tidemark.plans import feed_queries, stream_queries


def gaps(messages, silence_time=dt.timedelta(hours=6)):
    """``messages``: (device, time), device None where there is none."""
    end, times, out = max(t for _, t in messages), {}, set()
    for device, at in messages:
        times.setdefault(device, set()).add(at)
    for device, own in times.items():
        own = sorted(own)
        if device is not None:
            out |= {(device, a, a + silence_time, b) for a, b in zip(own, own[1:] + [None]) if (b or end) - a > silence_time}
    return out


def test_whole_queue(spark, sf0001):
    parsed = stream_queries.parsed_queue(spark, sf0001)
    device = sd.field(sd.fields_map(parsed["entries"]), "device_id")["value"]
    messages = [(None if r.bad_pair else r.device, r.queued_at) for r in parsed.select("bad_pair", device.alias("device"), "queued_at").collect()]
    found = [tuple(r) for r in feed_queries.device_offline_alerts(spark, sf0001).collect()]
    assert len(found) == len(set(found)) and set(found) == gaps(messages) and len(found) > 10
