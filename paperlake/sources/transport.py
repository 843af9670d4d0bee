"""Transports: how a fetch task turns a URL into a response.

A transport factory is a picklable callable, called once per task, that returns an object
with ``request(url, context) -> Response``. ``context`` is the job row as a dict, so a
transport can read per-job columns that the plan joined in (recorded answers, credentials).
"""

from __future__ import annotations

import urllib.error
import urllib.request
from dataclasses import dataclass
from typing import Any, Protocol

USER_AGENT = "paperlake/0.1 (document fetcher)"


@dataclass(frozen=True)
class Response:
    status: int | None
    content: bytes | None
    declared_length: int | None
    error: str | None = None

    def complete(self) -> bool:
        """A 200 whose body is present and as long as the server declared."""
        if self.status != 200 or self.content is None:
            return False
        return self.declared_length is None or len(self.content) == self.declared_length


class Transport(Protocol):
    def request(self, url: str, context: dict[str, Any]) -> Response: ...


class HttpTransport:
    """Plain HTTP(S) GET with a User-Agent and a timeout."""

    def __init__(self, timeout: float = 60.0, user_agent: str = USER_AGENT):
        self.timeout = timeout
        self.user_agent = user_agent

    def request(self, url: str, context: dict[str, Any]) -> Response:
        req = urllib.request.Request(url, headers={"User-Agent": self.user_agent})
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                declared = resp.headers.get("Content-Length")
                body = resp.read()
                return Response(resp.status, body, int(declared) if declared else None)
        except urllib.error.HTTPError as e:
            return Response(e.code, None, None, f"{e.code} {e.reason}")
        except Exception as e:
            return Response(None, None, None, f"{type(e).__name__}: {e}")


class ReplayTransport:
    """Replays recorded server answers carried in the job row.

    ``context[column]`` lists the answers for the job's URL ordered by attempt. The k-th
    request for a URL gets the k-th answer, requests past the end get the last answer again,
    and a URL without answers refuses the connection. Counts are kept per URL.
    """

    def __init__(self, column: str = "responses"):
        self.column = column
        self.counts: dict[str, int] = {}

    def request(self, url: str, context: dict[str, Any]) -> Response:
        k = self.counts.get(url, 0)
        self.counts[url] = k + 1
        answers = context.get(self.column)
        if answers is None or len(answers) == 0:
            return Response(None, None, None, "connection refused")
        a = answers[min(k, len(answers) - 1)]
        content = a.get("content")
        return Response(a.get("status"), bytes(content) if content is not None else None,
                        a.get("content_length"), a.get("error"))


def http_transport_factory(timeout: float = 60.0):
    return lambda: HttpTransport(timeout)


def replay_transport_factory(column: str = "responses"):
    return lambda: ReplayTransport(column)
