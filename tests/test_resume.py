"""Runs that were interrupted or fail in places, metrics of many run names, and pruned scans."""

import re
import threading

import pytest

from paperlake.operators import acquire as aq
from paperlake.operators import metadata as md
from paperlake.operators import rag
from paperlake.plans import acquisition
from paperlake.plans.acquisition import Fetch
from paperlake.session import complete_versions, run_dir
from paperlake.sources.transport import Response, replay_transport_factory


def no_wait(seconds):
    pass


class Interrupted(BaseException):
    """Ends a task, as a lost executor does."""


class EndsAfterTwoDownloads:
    def __init__(self):
        self.inner, self.made = replay_transport_factory("responses")(), 0

    def request(self, url, context):
        if self.made == 2:
            raise Interrupted("task interrupted")
        answer = self.inner.request(url, context)
        self.made += answer.complete()
        return answer


def test_downloads_resume_where_only_spark_can_write(spark, sf001, monkeypatch):
    def refuse(uri):
        raise ValueError("unknown scheme")

    monkeypatch.setattr(aq, "_arrow_store", refuse)
    out = run_dir(spark, "test")
    with pytest.warns(UserWarning, match="end of each run"):
        first = acquisition.acquire(spark, sf001, out, Fetch(sleep=no_wait)).fetched.where("ok").select("paper_id").collect()
        again = acquisition.acquire(spark, sf001, out, Fetch(Breaks, sleep=no_wait)).fetched
    assert first and sorted(again.where("ok").select("paper_id").collect()) == sorted(first)
    new = spark.read.parquet(complete_versions(spark, f"{out}/fetch")[-1])
    assert new.where("ok").isEmpty() and not new.isEmpty()
    assert spark.read.parquet(f"{out}/blob_cache").count() == len(first)


def test_ledger_path_without_a_scheme_is_spark_s(spark, tmp_path):
    assert aq.task_ledger(spark, str(tmp_path / "ledger")) == f"file:{tmp_path}/ledger"


class Breaks:
    def request(self, url, context):
        raise OSError(f"no route to {url}")


def test_a_request_that_raises_fails_alone(spark):
    jobs = spark.createDataFrame([("a", "http://a.example"), ("b", None)], "paper_id string, pdf_url string")
    rows = {r.paper_id: r for r in aq.fetch_documents(jobs, Breaks, partitions=1, sleep=no_wait).collect()}
    assert (rows["a"].ok, rows["a"].attempts, rows["a"].error) == (False, 3, "OSError: no route to http://a.example")
    assert rows["b"].error == "no document URL"


class AnswersFourTogether:
    """Answers only when four requests are open at the same time."""

    def __init__(self):
        self.together = threading.Barrier(4)

    def request(self, url, context):
        self.together.wait(timeout=20)
        return Response(200, url.encode(), None)


def test_connections_of_a_task_wait_at_the_same_time(spark):
    jobs = spark.range(8).selectExpr("string(id) AS paper_id", "concat('http://a.example/', id) AS pdf_url")
    rows = aq.fetch_documents(jobs, AnswersFourTogether, partitions=1, sleep=no_wait, connections=4).collect()
    assert {(r.paper_id, r.attempts, bytes(r.content)) for r in rows} == {(str(i), 1, b"http://a.example/%d" % i) for i in range(8)}


def test_jobs_of_one_url_share_a_connection(spark):
    answers = [(1, 503, None), (2, None, None), (3, 200, b"first"), (4, 200, b"second")]
    responses = spark.createDataFrame([("http://a.example", k, s, None, c, None) for k, s, c in answers],
                                      "url string, attempt int, status int, error string, content binary, content_length long")
    jobs = spark.createDataFrame([(p, "http://a.example") for p in "ab"], "paper_id string, pdf_url string")
    rows = aq.fetch_documents(aq.with_recorded_responses(jobs, responses), replay_transport_factory(), sleep=no_wait, connections=8).collect()
    assert sorted((r.attempts, bytes(r.content)) for r in rows) == [(1, b"second"), (3, b"first")]


def test_answers_keep_blank_lines_of_the_passage():
    prompt = "Question: q\n\nPassages:\n[1] first part\n\nsecond part\n\n[2] other"
    assert rag.first_passage_generator()([prompt]) == ["first part\n\nsecond part"]


def test_answers_keep_numbered_lists_of_the_passage(spark):
    passage = "Two sources:\n\n[1] a book\n\n[2] a paper"
    run_rows = spark.createDataFrame([(1, "p1", 1), (1, "p2", 2), (2, "none", 1)], "query_id long, paper_id string, rank int")
    passages = spark.createDataFrame([("p1", passage), ("p2", "other")], "paper_id string, passage string")
    queries = spark.createDataFrame([(1, "q"), (2, "r")], "query_id long, text string")
    got = rag.answer(rag.pack_prompts(run_rows, passages, queries)).collect()
    assert {r.query_id: r.answer for r in got} == {1: passage, 2: ""}


@pytest.mark.parametrize("job", [md.latest_papers, md.page_results, md.dedupe_papers, aq.plan_jobs])
def test_newest_rows_read_only_their_columns(spark, sf0001, job):
    plan = job(spark.read.parquet(f"{sf0001}/feed_entries.parquet"))._jdf.queryExecution().executedPlan().toString()
    read = " ".join(re.findall(r"ReadSchema: \S+", plan))
    assert "entry_id" in read and "summary" not in read and "authors" not in read
