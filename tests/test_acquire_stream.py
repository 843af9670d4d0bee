"""Streaming acquisition tries failed downloads again."""

import datetime as dt
import os

from paperlake.schemas import FEED_ENTRY
from paperlake.session import run_dir
from paperlake.sources.transport import Response
from paperlake.streaming.acquire_stream import acquire_stream


def test_failed_downloads_are_tried_again(spark, tmp_path):
    """Made-up entries; the server refuses two papers until its second day."""
    day = dt.datetime(2024, 1, 1)
    source, out, second_day = str(tmp_path / "source"), run_dir(spark, "test"), str(tmp_path / "second-day")

    class Server:
        def request(self, url, context):
            if "late" in url and not os.path.exists(second_day):
                return Response(503, None, None)
            return Response(200, b"one page", 8)

    def deliver(*names):
        rows = [{"entry_id": f"http://example.org/abs/{n}v1", "pdf_url": f"http://example.org/pdf/{n}v1", "published": day,
                 "updated": day, "harvested_at": day} for n in names]
        spark.createDataFrame([tuple(r.get(c) for c in FEED_ENTRY.fieldNames()) for r in rows], FEED_ENTRY).coalesce(1).write.mode(
            "append").parquet(source)
        log = acquire_stream(spark, source, f"{out}/target", f"{out}/checkpoint", [], Server, sleep=lambda s: None)
        return sorted((r.batch, r.paper_id, r.fetched, r.n_pages) for r in log.collect())

    first = [(0, "late-1v1", False, 0), (0, "late-2v1", False, 0), (0, "on-timev1", True, 1)]
    assert deliver("late-1", "late-2", "on-time") == first
    open(second_day, "w").close()
    second = first + [(1, "late-1v1", True, 1), (1, "late-2v1", True, 1), (1, "newv1", True, 1)]
    assert deliver("late-1", "on-time", "new") == second
    assert deliver("late-2", "new") == second


def test_dead_addresses_are_asked_less_and_less(spark, tmp_path):
    """Made-up entries of papers whose addresses never answer; one gets a new version later."""
    day = dt.datetime(2024, 1, 1)
    source, out = str(tmp_path / "source"), run_dir(spark, "test")

    class DeadServer:
        def request(self, url, context):
            return Response(200, b"one page", 8) if "v2" in url else Response(404, None, None)

    log = None
    for batch in range(5):
        names = {0: ["deadv1", "oldv1"], 1: ["oldv2"]}.get(batch, [f"other{batch}v2"])
        rows = [{"entry_id": f"http://example.org/abs/{n}", "pdf_url": f"http://example.org/pdf/{n}", "published": day,
                 "updated": day, "harvested_at": day} for n in names]
        spark.createDataFrame([tuple(r.get(c) for c in FEED_ENTRY.fieldNames()) for r in rows], FEED_ENTRY).coalesce(1).write.mode(
            "append").parquet(source)
        log = acquire_stream(spark, source, f"{out}/target", f"{out}/checkpoint", [], DeadServer, sleep=lambda s: None)
    tries = sorted((r.paper_id, r.batch) for r in log.collect() if not r.paper_id.startswith("other"))
    assert tries == [("deadv1", 0), ("deadv1", 1), ("deadv1", 3), ("oldv1", 0), ("oldv2", 1)]
