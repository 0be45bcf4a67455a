"""The hourly history against plain Python, with statuses withdrawn before, after and between their deliveries."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq

from trendstream.sources.tables import read_stream_table
from trendstream.streaming.runner import StreamSettings, run_until_caught_up
from trendstream.streaming.trend_history import ranked_period, start_trend_history

START = dt.datetime(2025, 3, 2)


def test_history_after_every_part_of_a_feed(spark, tmp_path):
    rng = random.Random(6)
    # Made-up posts: few ids, so that many are delivered again, reposted or withdrawn.
    records = []
    for offset in range(240):
        status_id = rng.randrange(60)
        if rng.random() < 0.15:
            value = {"delete": {"status": {"id": status_id}}}
        else:
            value = {"id": status_id, "text": " ".join(rng.choices(["#aa", "#bb", "@cc", "#d", "word"], k=3))}
            if status_id % 2:
                value["retweeted_status"] = {"id": status_id // 4}
        records.append((offset, START + dt.timedelta(minutes=11 * offset), value))

    source = tmp_path / "source"
    source.mkdir()
    settings = StreamSettings(str(tmp_path / "job"))

    def expected(seen):
        used, gone = {}, set()
        for _, at, value in seen:
            if "delete" in value:
                gone.add(value["delete"]["status"]["id"])
            else:
                used.setdefault(value["id"], (at, value))
        counts = collections.Counter()
        for status_id, (at, value) in used.items():
            if not {status_id, value.get("retweeted_status", {}).get("id")} & gone:
                counts.update((at.replace(minute=0), t) for t in value["text"].split() if t in ("#aa", "#bb", "@cc"))
        return counts

    parts = [0, 30, 31, 90, 130, 131, 200, 240]
    for i, (a, b) in enumerate(zip(parts, parts[1:])):
        rows = [{"wire_offset": o, "partition_id": 0, "arrived_at": at.replace(tzinfo=dt.timezone.utc), "topic": "statuses",
                 "msg_key": None, "value": json.dumps(value).encode()} for o, at, value in records[a:b]]
        schema = pa.schema([("wire_offset", pa.int64()), ("partition_id", pa.int32()), ("arrived_at", pa.timestamp("us", "UTC")),
                            ("topic", pa.string()), ("msg_key", pa.binary()), ("value", pa.binary())])
        pq.write_table(pa.Table.from_pylist(rows, schema), source / f"{i}.parquet")
        os.utime(source / f"{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
        if i in (1, 3):
            continue  # the next run takes this part as a batch of its own
        stream = read_stream_table(spark, str(source), "status_wire", max_files_per_trigger=1)
        query, history = start_trend_history(stream, settings)
        run_until_caught_up(query)
        rows = history.latest(spark).collect()
        assert {(r.hour, r.token): r.n for r in rows} == expected(records[:b])

    start, end = START + dt.timedelta(hours=5), START + dt.timedelta(hours=30)
    totals = collections.Counter()
    for (hour, token), n in expected(records).items():
        if start <= hour < end:
            totals[token] += n
    ranked = ranked_period(spark, history, start, end).collect()
    assert {r.token: r.frequency for r in ranked} == totals
    assert [r.rank for r in sorted(ranked) if r.kind == "hashtag"] == [1, 2]
