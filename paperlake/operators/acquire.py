"""Acquisition: plan fetch jobs, skip cached papers, download with retries, split failures.

Downloads are side effects inside a lazy plan, so the fetch stage is written once and read
back (``paperlake.session.materialize``) before anything else looks at it. Within a task,
finished requests are also recorded in a ledger on shared storage; a retried task reads the
ledger and reuses those answers, so each URL is requested once even when tasks fail. Later runs
take every document that the ledger holds from there.
"""

from __future__ import annotations

import time
import uuid
import warnings
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from itertools import chain, groupby
from math import ceil
from queue import SimpleQueue

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperlake.functions.text import safe_name
from paperlake.operators.metadata import latest_rows
from paperlake.session import hadoop_fs, path_exists
from paperlake.sources.transport import Response

FETCH_RESULT = T.StructType([
    T.StructField("paper_id", T.StringType()),
    T.StructField("pdf_url", T.StringType()),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("last_status", T.IntegerType()),
    T.StructField("error", T.StringType()),
])

# Downloaded documents are handed back to Spark in batches of this many.
OUTPUT_ROWS = 16
MAX_TASKS_PER_CORE = 16
# Connections that a task keeps where recorded answers are replayed, which burdens no server.
REPLAY_CONNECTIONS = 512
# With several connections, what finishes within this many seconds is recorded together.
GATHER_SECONDS = 0.25
DEFAULT_DELAY = 3.0
DEFAULT_RETRIES = 3
DEFAULT_BACKOFF = 2.0


def plan_jobs(raw: DataFrame, raw_dir: str = "") -> DataFrame:
    """One work item per paper (latest version): URL and cache file paths of the text layout."""
    prefix = f"{raw_dir.rstrip('/')}/" if raw_dir else ""
    latest = latest_rows(raw, columns=["pdf_url"]).select(F.col("short_id").alias("paper_id"), "pdf_url")
    return latest.select(
        "paper_id", "pdf_url",
        F.concat(F.lit(prefix + "pdfs/"), safe_name("paper_id"), F.lit(".pdf")).alias("pdf_path"),
        F.concat(F.lit(prefix + "texts/"), safe_name("paper_id"), F.lit(".txt")).alias("txt_path"))


def jobs_for(metadata: DataFrame, raw_dir: str = "") -> DataFrame:
    """One work item per distinct ``paper_id`` of a metadata table."""
    prefix = f"{raw_dir.rstrip('/')}/" if raw_dir else ""
    papers = metadata.groupBy("paper_id").agg(F.first("pdf_url", ignorenulls=True).alias("pdf_url"))
    return papers.select(
        "paper_id", "pdf_url",
        F.concat(F.lit(prefix + "pdfs/"), safe_name("paper_id"), F.lit(".pdf")).alias("pdf_path"),
        F.concat(F.lit(prefix + "texts/"), safe_name("paper_id"), F.lit(".txt")).alias("txt_path"))


def pending_work(jobs: DataFrame, cache: DataFrame) -> DataFrame:
    """Jobs whose exact ``paper_id`` has no row in ``cache``."""
    return jobs.join(cache.select("paper_id").distinct(), "paper_id", "left_anti")


def cache_hits(jobs: DataFrame, cache: DataFrame) -> DataFrame:
    """Jobs whose exact ``paper_id`` is in ``cache``."""
    return jobs.join(cache.select("paper_id").distinct(), "paper_id", "left_semi")


def _arrow_store(uri: str):
    """File system and path for Python code; Spark's names of S3 stand for the same store."""
    import pyarrow.fs as pafs
    scheme, colon, rest = uri.partition(":")
    if scheme == "file":
        return pafs.LocalFileSystem(), "/" + rest.lstrip("/")
    return pafs.FileSystem.from_uri(("s3" if scheme in ("s3a", "s3n") else scheme) + colon + rest)


def task_ledger(spark: SparkSession, ledger_dir: str) -> str | None:
    """``ledger_dir`` as a full URI if Python tasks can write there, else None.

    Spark's configuration decides which store a path without a scheme means.
    """
    fs, path = hadoop_fs(spark, ledger_dir)
    uri = fs.makeQualified(path).toString()
    try:
        store, base = _arrow_store(uri)
        store.create_dir(base, recursive=True)
    except (OSError, ValueError, NotImplementedError) as e:
        warnings.warn(f"Requests are recorded at the end of each run only, tasks cannot write to {uri}: {e}")
        return None
    return uri


class _Ledger:
    """Fetch results of one partition, recorded in a folder of its own on shared storage.

    A retried task of the same run repeats no request. Later runs read the ledger with
    ``recorded_downloads``.
    """

    def __init__(self, root: str | None, partition: int, run_id: str = ""):
        self.run_id = run_id
        self.fs = None
        if root:
            self.fs, base = _arrow_store(root)
            self.base = f"{base}/{uuid.uuid5(uuid.NAMESPACE_OID, run_id).hex}/p{partition:05d}"
            self.fs.create_dir(self.base, recursive=True)

    def previous(self) -> dict[str, dict]:
        """What an earlier attempt of this task has done."""
        if not self.fs:
            return {}
        import pyarrow.fs as pafs
        done: dict[str, dict] = {}
        for info in self.fs.get_file_info(pafs.FileSelector(self.base)):
            if info.path.endswith(".parquet"):
                with self.fs.open_input_file(info.path) as f:
                    for row in pq.read_table(f).to_pylist():
                        done[row["paper_id"]] = {k: row[k] for k in FETCH_RESULT.fieldNames()}
        return done

    def add(self, rows: list[dict]) -> None:
        if not self.fs or not rows:
            return
        table = pa.Table.from_pylist([{**r, "run_id": self.run_id} for r in rows], schema=_LEDGER_SCHEMA)
        name = f"{self.base}/{uuid.uuid4().hex}.parquet"
        tmp = name + ".tmp"
        with self.fs.open_output_stream(tmp) as f:
            pq.write_table(table, f)
        self.fs.move(tmp, name)


_LEDGER_SCHEMA = pa.schema([
    ("paper_id", pa.string()), ("pdf_url", pa.string()), ("attempts", pa.int32()),
    ("ok", pa.bool_()), ("content", pa.binary()), ("last_status", pa.int32()), ("error", pa.string()),
    ("run_id", pa.string()),
])


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Every finished request of all runs, with its ``run_id``; empty where there was none."""
    schema = T.StructType([*FETCH_RESULT.fields, T.StructField("run_id", T.StringType())])
    if not path_exists(spark, ledger_dir):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(ledger_dir)


def record_run(fetched: DataFrame, ledger_dir: str, run_id: str) -> None:
    """Record a run's written results where its tasks could not do so themselves."""
    if task_ledger(fetched.sparkSession, ledger_dir) is None:
        fetched.select(*FETCH_RESULT.fieldNames(), F.lit(run_id).alias("run_id")).write.mode("append").parquet(ledger_dir)


def recorded_downloads(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """One row of ``FETCH_RESULT`` per document that any run has downloaded."""
    return read_ledger(spark, ledger_dir).where("ok").dropDuplicates(["paper_id"]).drop("run_id")


def fetch_one(url: str | None, context: dict, transport, sleep: Callable[[float], None],
              retries: int, backoff: float) -> dict:
    """Request ``url`` up to ``retries`` times, waiting ``backoff * 2**(k-1)`` after failure k."""
    if url is None:
        return {"attempts": 0, "ok": False, "content": None, "last_status": None, "error": "no document URL"}
    resp = Response(None, None, None, "not requested")
    for attempt in range(1, retries + 1):
        try:
            resp = transport.request(url, context)
        except Exception as e:  # a request that fails costs only its own document
            resp = Response(None, None, None, f"{type(e).__name__}: {e}")
        if resp.complete():
            return {"attempts": attempt, "ok": True, "content": resp.content,
                    "last_status": resp.status, "error": None}
        if attempt < retries:
            sleep(backoff * 2 ** (attempt - 1))
    if resp.error:
        err = resp.error
    elif resp.status == 200 and resp.content is not None:
        err = f"incomplete transfer: {len(resp.content)} of {resp.declared_length} bytes"
    elif resp.status == 200:
        err = "empty response body"
    elif resp.status is None:
        err = "no response"
    else:
        err = f"HTTP {resp.status}"
    return {"attempts": retries, "ok": False, "content": None, "last_status": resp.status, "error": err}


def over_connections(jobs: Iterable[dict], fetch: Callable[[dict], dict], pause: Callable[[dict], None],
                     connections: int) -> Iterator[list[dict]]:
    """Results of ``fetch`` as they come in, from at most ``connections`` jobs at a time.

    A connection hands over each result, then calls ``pause`` with it before its next job.
    Neighbouring jobs of one URL share a connection and keep their order. When a job breaks off, no
    further one starts, and what the others have fetched is handed over before the error is raised.
    """
    results: SimpleQueue = SimpleQueue()
    broken: list[BaseException] = []

    def work(group: list[dict]) -> None:
        for job in group:
            row = fetch(job)
            results.put(row)
            pause(row)

    def gather(running: set) -> tuple[set, list[dict]]:
        ended, running = wait(running, GATHER_SECONDS, FIRST_EXCEPTION)
        broken.extend(e for e in (f.exception() for f in ended) if e)
        return running, [results.get() for _ in range(results.qsize())]

    with ThreadPoolExecutor(connections) as pool:
        running: set = set()
        for _, group in groupby(jobs, lambda job: job["pdf_url"]):
            running.add(pool.submit(work, list(group)))
            while len(running) >= connections and not broken:
                running, rows = gather(running)
                yield rows
            if broken:
                break
        while running:
            running, rows = gather(running)
            yield rows
    if broken:
        raise broken[0]


def fetch_documents(jobs: DataFrame, transport_factory: Callable[[], object],
                    partitions: int | None = None, delay: float = DEFAULT_DELAY,
                    retries: int = DEFAULT_RETRIES, backoff: float = DEFAULT_BACKOFF,
                    sleep: Callable[[float], None] = time.sleep,
                    ledger_dir: str | None = None, run_id: str | None = None, connections: int = 1) -> DataFrame:
    """Download each job's document: ``(paper_id, pdf_url, attempts, ok, content, last_status, error)``.

    Jobs are range-partitioned by URL into ``partitions`` tasks (default: one task for every
    ``connections`` jobs, at least one per core and at most ``MAX_TASKS_PER_CORE`` per core), so a
    long task never starts last; answers for one URL are counted in one place. Each task keeps
    ``connections`` connections, whose waits overlap. A connection waits between retries and pauses
    ``delay`` after every download, so the request rate is at most ``running tasks * connections / delay``
    per second: choose ``connections`` by what the server allows. They share the task's transport.
    Other job columns reach the transport as context.
    With ``ledger_dir``, every finished job is recorded on shared storage right away; a
    retried task reuses those records instead of requesting again (see ``_Ledger``). On storage
    that only Spark can write to, hand the written result to ``record_run``.
    """
    spark = jobs.sparkSession
    cores = spark.sparkContext.defaultParallelism
    n = partitions or max(cores, min(ceil(jobs.count() / connections), MAX_TASKS_PER_CORE * cores))
    run_id = run_id or uuid.uuid4().hex
    ledger_dir = task_ledger(spark, ledger_dir) if ledger_dir else None
    context_cols = [c for c in jobs.columns if c not in ("paper_id", "pdf_url")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext
        ctx = TaskContext.get()
        ledger = _Ledger(ledger_dir, ctx.partitionId() if ctx else 0, run_id)
        done = ledger.previous()
        transport = transport_factory()

        def fetch(job: dict) -> dict:
            context = {c: job.get(c) for c in context_cols}
            res = fetch_one(job["pdf_url"], context, transport, sleep, retries, backoff)
            return {"paper_id": job["paper_id"], "pdf_url": job["pdf_url"], **res}

        def pause(row: dict) -> None:
            if row["ok"]:
                sleep(delay)

        reused: list[dict] = []

        def left() -> Iterator[dict]:
            for job in chain.from_iterable(pdf.to_dict("records") for pdf in batches):
                if job["paper_id"] in done:
                    reused.append(done[job["paper_id"]])
                else:
                    yield job

        out: list[dict] = []
        for rows in over_connections(left(), fetch, pause, connections):
            ledger.add(rows)
            out += rows + reused
            reused.clear()
            while len(out) >= OUTPUT_ROWS:
                yield pd.DataFrame(out[:OUTPUT_ROWS], columns=FETCH_RESULT.fieldNames())
                out = out[OUTPUT_ROWS:]
        out += reused
        if out:
            yield pd.DataFrame(out, columns=FETCH_RESULT.fieldNames())

    # Range partitioning spreads the URLs evenly over the tasks (hashing would pile several
    # slow jobs into some tasks); a retried task reads the same shuffle output, so it sees
    # the same jobs and finds its own ledger files.
    return jobs.repartitionByRange(n, "pdf_url").sortWithinPartitions("pdf_url").mapInPandas(run, FETCH_RESULT)


def split_failures(df: DataFrame, stage: str) -> tuple[DataFrame, DataFrame]:
    """Split a materialised stage into ``(ok, errors)`` on its ``error`` column.

    ``errors`` has ``(paper_id, stage, error)`` plus any ``attempts``/``last_status`` columns.
    """
    ok = df.where(F.col("error").isNull())
    extra = [c for c in ("attempts", "last_status") if c in df.columns]
    errors = df.where(F.col("error").isNotNull()).select(
        "paper_id", F.lit(stage).alias("stage"), *extra, "error")
    return ok, errors


def recorded_responses(url_responses: DataFrame) -> DataFrame:
    """Recorded answers per URL, ordered by attempt, for the replay transport."""
    answers = url_responses.dropDuplicates(["url", "attempt"])
    return (answers.groupBy("url")
            .agg(F.array_sort(F.collect_list(F.struct(
                "attempt", "status", "error", "content", "content_length"))).alias("responses")))


def with_recorded_responses(jobs: DataFrame, url_responses: DataFrame) -> DataFrame:
    """Attach each job's recorded answers (``responses``) by exact URL."""
    rec = recorded_responses(url_responses)
    return jobs.join(rec, jobs["pdf_url"] == rec["url"], "left").drop("url")
