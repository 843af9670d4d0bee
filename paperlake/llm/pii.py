"""Personal data in texts: four patterns, and what stands where they usually stand.

Addresses, card and phone numbers found by pattern are the seeds. The two words before them are
lexical patterns. A pattern holds if most of what follows it in the whole corpus are known
identifiers. Whatever else follows it is personal data too, though no pattern of characters
describes it: names, handles, numbers in short groups. Such finds are known from then on and
support patterns where else they occur, until no further pattern holds.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperlake.session import materialize, run_dir

KINDS = ("email", "ip", "card", "phone")
#: A pattern needs this many different identifiers, and this share of all that follows it.
LEAST_SEEDS, LEAST_SHARE = 5, 0.5
#: Filters of words and word pairs have 16 bits for each entry, and at most this many (32 MB).
MOST_BITS = 1 << 28
_PAGE = 1 << 15  # bits in a bitmap of Spark's bitmap functions
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[+0-9][0-9 ().+-]*")  # whatever matches below lies within one of these
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"\S+")
_EDGES = ".,;:!?\"'()[]<>{}"


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_base(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of every email address, IP address, card and phone number."""
    out, free = [], 0
    host = _HOST.search(text) if "@" in text else None
    while host:
        start = host.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < host.start():
            out.append((0, start, host.end()))
            free = host.end()
            host = _HOST.search(text, free)
        else:
            host = _HOST.search(text, host.start() + 1)
    for run in _NUMBERS.finditer(text):
        if run.end() - run.start() < 7:
            continue
        part, at = run[0], run.start()
        if "." in part:
            out += [(1, at + m.start(), at + m.end()) for m in _IP.finditer(part)
                    if all(len(n := x.lstrip("0")) < 4 and int(n or 0) < 256 for x in m[0].split("."))]
        for m in _CARD.finditer(part):
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                out.append((2, at + m.start(), at + m.end()))
        if "+" in part:
            out += [(3, at + m.start(), at + m.end()) for m in _PHONE.finditer(part) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return sorted(out)


def _seeds(text: str, base: list[tuple[int, int, int]]) -> list[dict]:
    """Kind, text and context of the first base span in each run of characters without white space.

    The context is the two words before that run, so ``mailto:`` or a bracket don't hide it.
    """
    out, free = [], 0
    for start, end, kind in sorted((a, b, k) for k, a, b in base):
        at, seen, free = start, free, max(free, end)
        while at > seen and not text[at - 1].isspace():
            at -= 1
        if start < seen or (at == seen and at and not text[at - 1].isspace()):
            continue
        words = []
        while at and len(words) < 2:
            while at and text[at - 1].isspace():
                at -= 1
            last = at
            while at and not text[at - 1].isspace():
                at -= 1
            words += [text[at:last]] if at < last else []
        if len(words) == 2:
            out.append({"kind": kind, "context": f"{words[1]} {words[0]}".lower(), "word": text[start:end]})
    return out


def _instance(text: str, words: list[tuple[int, int]], i: int) -> tuple[int, int]:
    """Where the name, number or other thing that begins with word ``i`` starts and ends.

    Groups of digits belong together, and so do capitalised words, up to a punctuation mark.
    """
    def bare(k: int) -> tuple[int, int]:
        word, (a, b) = text[slice(*words[k])], words[k]
        left = len(word) - len(word.lstrip(_EDGES))
        return a + left, max(a + left, b - len(word) + len(word.rstrip(_EDGES)))

    start, end = bare(i)
    for alike in (lambda w: w[:1].isdigit() and not any(map(str.isalpha, w)), lambda w: w[:1].isupper()):
        k = i
        if alike(text[start:end].lstrip("+")):
            while k + 1 < len(words) and (end == words[k][1] or text[end:words[k][1]] == ")") and alike(text[slice(*words[k + 1])].lstrip("(")):
                k += 1
                end = bare(k)[1]
            break
    return start, end


_SPAN = "struct<kind:int,start:long,end:long>"


def scan(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, base, seeds)`` per row of ``docs(doc_id, text)``, over its whole text."""
    span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))
    seed = pa.list_(pa.struct([("kind", pa.int32()), ("context", pa.string()), ("word", pa.string())]))

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            base = [find_base(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([[dict(zip(("kind", "start", "end"), s)) for s in b] for b in base], span),
                 pa.array([_seeds(t, b) for t, b in zip(texts, base)], seed)], ["doc_id", "text_key", "base", "seeds"])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
        scanned, f"doc_id long, text_key long, base array<{_SPAN}>, seeds array<struct<kind:int,context:string,word:string>>")


def _filter(strings: DataFrame) -> Callable[[str], int]:
    """A test that every string of the one column passes, and few others.

    Its size is bounded; past that more others pass, which a join has to sort out.
    """
    bits = _PAGE
    while bits < min(16 * strings.count(), MOST_BITS):
        bits *= 2
    bucket = F.crc32(F.encode(strings.columns[0], "UTF-8")) % bits + 1
    pages = strings.select(bucket.alias("b")).groupBy(F.bitmap_bucket_number("b").alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("b")).alias("bitmap"))
    table = bytearray(bits // 8)
    for row in pages.toLocalIterator():
        table[(row.page - 1) * _PAGE // 8:row.page * _PAGE // 8] = row.bitmap
    shared = strings.sparkSession.sparkContext.broadcast(bytes(table))

    def passes(string: str) -> int:
        b = zlib.crc32(string.encode("utf-8", "replace")) % bits
        return shared.value[b >> 3] >> (b & 7) & 1
    return passes


def _pair_filters(contexts: DataFrame) -> tuple[Callable[[str], int], Callable[[str], int]]:
    return _filter(contexts.select("context")), _filter(contexts.select(F.substring_index("context", " ", -1).alias("last")).distinct())


def _remembered(test: Callable[[str], int]) -> Callable[[list[str]], dict[str, int]]:
    """``test`` for all words of a text, remembering the short ones."""
    known: dict[str, int] = {}

    def tested(words: list[str]) -> dict[str, int]:
        if len(known) > 500_000:
            known.clear()
        long = {}
        for w in set(words).difference(known):
            (known if len(w) <= 40 else long)[w] = test(w)
        return {**known, **long} if long else known
    return tested


def count_followers(docs: DataFrame, contexts: DataFrame) -> DataFrame:
    """``(context, total)``: how many words of the corpus follow each of the contexts."""
    pair, last = _pair_filters(contexts)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, tested = Counter(), _remembered(last)
        for batch in batches:
            for text in batch.column(0):
                words = (text.as_py() or "").lower().split()
                listed = tested(words)
                counts.update(f"{a} {b}" for a, b in zip(words, words[1:-1]) if listed[b])
            if len(counts) > 200_000:
                yield table(counts)
                counts.clear()
        yield table(counts)

    def table(counts: Counter) -> pa.RecordBatch:
        kept = [(k, n) for k, n in counts.items() if pair(k)]
        return pa.record_batch({"context": pa.array([k for k, _ in kept], pa.string()), "n": pa.array([n for _, n in kept], pa.int64())})

    found = docs.select("text").mapInArrow(counted, "context string, n long")
    return found.join(contexts, "context").groupBy("context").agg(F.sum("n").alias("total"))


def _instances(docs: DataFrame, wanted: Callable[[], Callable[[list[str]], list[int]]]) -> DataFrame:
    """``(doc_id, text_key, context, word, start, end)`` of what begins at the word numbers that ``wanted`` picks.

    Base spans are left out. ``wanted`` is called once for each task and gets the lower-cased words of a text.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pick = wanted()
        for batch in batches:
            rows = []
            for doc_id, key, text in zip(*(c.to_pylist() for c in batch.columns)):
                lowered = (text or "").lower().split()
                places = pick(lowered)
                if not places:
                    continue
                words = [m.span() for m in _WORD.finditer(text)]
                base, b = sorted((a, b) for _, a, b in find_base(text)), 0
                for i in places:
                    start, end = _instance(text, words, i)
                    while b < len(base) and base[b][1] <= words[i][0]:
                        b += 1
                    if start < end and not (b < len(base) and base[b][0] < end):
                        rows.append((doc_id, key, f"{lowered[i - 2]} {lowered[i - 1]}", text[start:end], start, end))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 6, types)], names)

    names = ["doc_id", "text_key", "context", "word", "start", "end"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()]
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        found, "doc_id long, text_key long, context string, word string, start long, end long")


def followers(docs: DataFrame, patterns: DataFrame) -> DataFrame:
    """Everything but base spans that follows one of ``patterns(context, kind, share)``."""
    pair, last = _pair_filters(patterns)

    def wanted():
        tested = _remembered(last)

        def pick(words: list[str]) -> list[int]:
            listed = tested(words)
            return [i + 2 for i, (a, b) in enumerate(zip(words, words[1:-1])) if listed[b] and pair(f"{a} {b}")]
        return pick
    return _instances(docs, wanted).join(patterns, "context")


def occurrences(docs: DataFrame, words: DataFrame) -> DataFrame:
    """``(context, word, times)``: after which contexts the corpus has each of ``words(word)``."""
    first = _filter(words.select(F.lower(F.regexp_extract("word", r"^\S+", 0)).alias("first")).distinct())

    def wanted():
        tested = _remembered(lambda w: first(w.strip(_EDGES)) or first(w.lstrip(_EDGES)))

        def pick(words: list[str]) -> list[int]:
            listed = tested(words)
            return [i for i in range(2, len(words)) if listed[words[i]]]
        return pick
    return _instances(docs, wanted).join(words.select("word"), "word").groupBy("context", "word").agg(F.count("*").alias("times"))


def find_by_context(docs: DataFrame, seeds: DataFrame) -> DataFrame | None:
    """``(doc_id, text_key, kind, start, end)`` of what follows patterns that hold; None if none does.

    ``seeds`` has ``kind``, ``context`` and ``word`` per occurrence. A find counts as much as its
    best pattern, so that patterns resting on finds need more of them.
    """
    folder = run_dir(docs.sparkSession, "lexical-patterns")
    edges = materialize(seeds.groupBy("context", "word").agg(F.count("*").alias("times")), f"{folder}/edges")
    known = materialize(seeds.groupBy("word").agg(F.min("kind").alias("kind"), F.lit(1.0).alias("trust")), f"{folder}/known")
    totals = held = spans = None
    step = 0
    while True:
        supported = edges.join(known, "word")
        many = supported.groupBy("context").agg(F.count_distinct("word").alias("n")).where(F.col("n") >= LEAST_SEEDS).select("context")
        many = materialize(many if totals is None else many.join(totals, "context", "left_anti"), f"{folder}/contexts-{step}")
        if not many.isEmpty():
            new = materialize(count_followers(docs, many), f"{folder}/totals-{step}")
            totals = new if totals is None else totals.unionByName(new)
        if totals is None:
            return None
        scored = (supported.join(totals, "context").groupBy("context", "kind").agg(
            (F.sum(F.col("trust") * F.col("times")) / F.greatest(F.max("total"), F.sum("times"))).alias("share"), F.count_distinct("word").alias("n"))
            .where((F.col("n") >= LEAST_SEEDS) & (F.col("share") >= LEAST_SHARE))
            .groupBy("context").agg(F.max(F.struct("share", "kind")).alias("best")).select("context", "best.kind", "best.share"))
        patterns = materialize(scored if held is None else scored.join(held, "context", "left_anti"), f"{folder}/patterns-{step}")
        if patterns.isEmpty():
            return spans
        held = patterns if held is None else held.unionByName(patterns)
        found = materialize(followers(docs, patterns), f"{folder}/found-{step}")
        spans = found if spans is None else spans.unionByName(found)
        best = found.groupBy("word").agg(F.max(F.struct("share", "kind")).alias("b")).select("word", "b.kind", F.col("b.share").alias("trust"))
        fresh = materialize(best.join(known, "word", "left_anti"), f"{folder}/fresh-{step}")
        if fresh.isEmpty():
            return spans
        edges = edges.unionByName(materialize(occurrences(docs, fresh), f"{folder}/edges-{step}"))
        known = known.unionByName(fresh)
        step += 1


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, base, found)`` per row of ``docs``: spans by pattern, and those found by context.

    Spans are ``(kind, start, end)`` in code points, ``kind`` an index into ``KINDS``, in order; the
    kind of a find is that of the seeds which usually stand in its place. A null text is empty; rows
    that share an id and text get the same spans; other columns are not read.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    scanned = materialize(scan(docs), f"{run_dir(docs.sparkSession, 'personal-data')}/scanned")
    spans = find_by_context(docs, scanned.select(F.explode("seeds").alias("s")).select("s.*"))
    none = F.array().cast(f"array<{_SPAN}>")
    if spans is None:
        return scanned.select("doc_id", "base", none.alias("found"))
    new = spans.groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).agg(
        F.sort_array(F.collect_set(F.struct("kind", "start", "end"))).alias("found"))
    return scanned.join(new, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left").select(
        "doc_id", "base", F.coalesce("found", none).alias("found"))
