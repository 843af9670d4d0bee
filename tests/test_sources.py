"""Readers of saved feed pages, id-list files and file caches."""

import os
import tempfile

from paperlake.sources.cache import read_raw_cache
from paperlake.sources.feed import read_id_list, read_metadata

# A made-up Atom entry in the layout of a preprint server's feed.
ATOM = """<?xml version="1.0" encoding="UTF-8"?>
<feed xmlns="http://www.w3.org/2005/Atom" xmlns:arxiv="http://arxiv.org/schemas/atom">
  <entry>
    <id>http://preprints.example.org/abs/2401.00001v2</id>
    <updated>2024-01-03T10:00:00Z</updated>
    <published>2024-01-01T09:30:00Z</published>
    <title>A made-up title</title>
    <summary>An invented abstract.</summary>
    <author><name>Ada Example</name></author>
    <author><name>Bo Example</name></author>
    <link href="http://preprints.example.org/abs/2401.00001v2" rel="alternate" type="text/html"/>
    <link title="pdf" href="http://preprints.example.org/pdf/2401.00001v2" rel="related" type="application/pdf"/>
    <arxiv:primary_category term="cs.CL"/>
    <category term="cs.CL"/>
    <category term="cs.IR"/>
  </entry>
</feed>
"""


def test_atom_pages(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(d, "page1.xml"), "w") as f:
        f.write(ATOM)
    r = read_metadata(spark, d, "atom").first()
    assert r.entry_id.endswith("/abs/2401.00001v2")
    assert [a.name for a in r.authors] == ["Ada Example", "Bo Example"]
    assert r.pdf_url == "http://preprints.example.org/pdf/2401.00001v2"
    assert (r.primary_category, r.categories) == ("cs.CL", ["cs.CL", "cs.IR"])
    assert r.published.year == 2024


def test_id_list_files(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(d, "list_a.txt"), "w") as f:
        f.write(" 2401.00001v1 \n\n\t\n2401.00001v1\r\ncs/0112017\n")
    rows = sorted((r.line_no, r.id) for r in read_id_list(spark, d).collect())
    assert rows == [(1, "2401.00001v1"), (4, "2401.00001v1"), (5, "cs/0112017")]


def test_file_caches(spark):
    d = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(d, "pdfs"))
    os.makedirs(os.path.join(d, "texts"))
    with open(os.path.join(d, "pdfs", "cs_0112017v1.pdf"), "wb") as f:
        f.write(b"%PDF-made-up")
    with open(os.path.join(d, "texts", "2401.00001v2.txt"), "w", newline="") as f:
        f.write("line one\r\nline two\n")
    pdfs = read_raw_cache(spark, d, "pdfs").collect()
    texts = read_raw_cache(spark, d, "texts").collect()
    assert [(r.name, bytes(r.content)) for r in pdfs] == [("cs_0112017v1", b"%PDF-made-up")]
    assert [(r.name, r.raw_text) for r in texts] == [("2401.00001v2", "line one\r\nline two\n")]
