"""Runs that start from a folder of cached documents and texts. All papers and pages are made up."""

import datetime as dt

from paperlake.plans import cache_folder
from paperlake.plans.acquisition import Fetch
from paperlake.plans.cache_folder import run_from_cache_folder
from paperlake.schemas import FEED_ENTRY
from paperlake.sources import cache
from paperlake.sources.cache import read_raw_cache
from paperlake.sources.transport import Response

DAY = dt.datetime(2024, 1, 1)


class Server:
    def request(self, url, context):
        if "gone" in url:
            raise ConnectionError("refused")
        return Response(200, b"\xff\xfe" if "broken" in url else b"new\fpages", None)


def test_only_missing_papers_are_requested(spark, tmp_path):
    names = ["text", "empty-text", "document", "empty-document", "cs/0112017", "new", "gone", "broken"]
    rows = [{"entry_id": f"http://example.org/abs/{n}v1", "pdf_url": f"http://example.org/pdf/{n}v1", "published": DAY,
             "updated": DAY, "harvested_at": DAY} for n in names]
    spark.createDataFrame([tuple(r.get(c) for c in FEED_ENTRY.fieldNames()) for r in rows], FEED_ENTRY).write.parquet(
        str(tmp_path / "feed_entries.parquet"))
    folder = tmp_path / "cache"
    files = {"texts/textv1.txt": b"a\r\nb", "texts/empty-textv1.txt": b"", "pdfs/textv1.pdf": b"not read", "pdfs/documentv1.pdf": "é\fb".encode(),
             "pdfs/empty-documentv1.pdf": b"", "pdfs/cs_0112017v1.pdf": b"old", "pdfs/notes.md": b"no document"}
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)

    def run(out):
        found = run_from_cache_folder(spark, str(tmp_path), str(folder), Fetch(Server, sleep=lambda s: None), out_dir=str(tmp_path / out))
        return {r.paper_id.removesuffix("v1"): (r.text_source, r.requests, r.n_chars) for r in found.collect()}

    held = {"text": ("text", 0, 4), "empty-text": ("text", 0, 0)}
    assert run("first") == held | {
        "document": ("document", 0, 3), "empty-document": ("document", 0, 0), "cs/0112017": ("document", 0, 3),
        "new": ("download", 1, 9), "gone": ("none", 3, None), "broken": ("download", 1, None)}
    errors = {(r.paper_id, r.stage) for r in spark.read.parquet(str(tmp_path / "first/errors")).collect()}
    assert errors == {("gonev1", "fetch"), ("brokenv1", "extract")}
    assert run("second") == held | {
        "document": ("text", 0, 3), "empty-document": ("text", 0, 0), "cs/0112017": ("text", 0, 3),
        "new": ("text", 0, 9), "gone": ("none", 3, None), "broken": ("document", 0, None)}
    assert {name: (folder / name).read_bytes() for name in files} == files


def test_the_folder_is_listed_once(spark, tmp_path, monkeypatch):
    spark.createDataFrame([], FEED_ENTRY).write.parquet(str(tmp_path / "feed_entries.parquet"))
    (tmp_path / "cache/texts").mkdir(parents=True)
    (tmp_path / "cache/texts/with space.txt").write_bytes(b"")
    listed, names = [], cache.cached_names
    for module in (cache, cache_folder):
        monkeypatch.setattr(module, "cached_names", lambda s, folder, kind: listed.append(kind) or names(s, folder, kind))
    cache_folder.run_from_cache_folder(spark, str(tmp_path), str(tmp_path / "cache"), Fetch(Server, sleep=lambda s: None)).collect()
    assert sorted(listed) == ["pdfs", "texts"]
    assert [tuple(r) for r in read_raw_cache(spark, str(tmp_path / "cache"), "texts").collect()] == [("with space", "")]


def test_a_folder_without_documents(spark, tmp_path):
    assert read_raw_cache(spark, str(tmp_path), "pdfs").collect() == []
    assert read_raw_cache(spark, str(tmp_path), "texts").columns == ["name", "raw_text"]
