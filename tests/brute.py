"""Plain-Python derivations of job results, used where SQL can't decode
invalid UTF-8 or state a stream's batch semantics.  Made for small inputs."""

from __future__ import annotations

import collections
import datetime as dt
import re

import pyarrow.parquet as pq

EPOCH = dt.datetime(1970, 1, 1)
INTEGER = re.compile(r"[+-]?[0-9]+\Z")
BATCH_US = 5_000_000


def jvm_split(s: str, sep: str) -> list[str]:
    if s == "":
        return [""]
    t = s.rstrip(sep)
    return [] if t == "" else t.split(sep)


def to_long(x):
    if x is None or not INTEGER.match(x):
        return None
    v = int(x)
    return v if -2 ** 63 <= v < 2 ** 63 else None


def micros(t: dt.datetime) -> int:
    d = t.replace(tzinfo=None) - EPOCH
    return d.days * 86_400_000_000 + d.seconds * 1_000_000 + d.microseconds


def stamp(us: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=us)


def rows(tables: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables}/{name}.parquet").to_pylist()


def unique_records(tables: str, topic: str | None = None) -> list[dict]:
    seen = {}
    for r in rows(tables, "topic_records"):
        if topic is None or r["topic"] == topic:
            seen[(r["topic"], r["partition"], r["offset"])] = r
    return list(seen.values())


def classify_clicks(tables: str):
    good, bad = [], []
    for r in unique_records(tables, "user_clicks"):
        p, o, v = r["partition"], r["offset"], r["value"]
        if v is None:
            bad.append((p, o, None, "null_value"))
            continue
        text = v.decode("utf-8", "replace")
        f = jvm_split(text, "\t")
        if len(f) != 6:
            bad.append((p, o, text, "field_count"))
            continue
        nums = [to_long(f[i]) for i in (1, 2, 3)]
        if None in nums:
            bad.append((p, o, text, "bad_number"))
            continue
        good.append((p, o, f[0], nums[0], nums[1], nums[2], f[4], f[5], micros(r["timestamp"])))
    return good, bad


def late_drop_counts(events, window_us: int, delay_us: int):
    """events: (arrival_us, event_us, key); the batch-by-batch watermark rule."""
    by_batch = collections.defaultdict(list)
    for a, ev, k in events:
        by_batch[a // BATCH_US].append((ev, k))
    high = None
    out = collections.Counter()
    for b in sorted(by_batch):
        mark = None if high is None else high - delay_us
        for ev, k in by_batch[b]:
            start = ev // window_us * window_us
            if mark is None or start + window_us > mark:
                out[(stamp(start), k)] += 1
        top = max(ev for ev, _ in by_batch[b])
        high = top if high is None else max(high, top)
    return [(w, k, n) for (w, k), n in out.items()]
