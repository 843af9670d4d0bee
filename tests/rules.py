"""Plain-Python statements of the chunking and fetching rules, used as brute-force checks."""

from __future__ import annotations

import bisect
import hashlib
import math
import re

import regex

SENTENCE = re.compile(r"[^.!?\n]*[.!?\n]+[ \t]*|[^.!?\n]+")
TOKEN = regex.compile(r"[\p{L}\p{N}]+")
WHITESPACE = set(chr(c) for c in list(range(0x09, 0x0E)) + list(range(0x1C, 0x21)) +
                 [0x85, 0xA0, 0x1680] + list(range(0x2000, 0x200B)) + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000])


def has_content(text: str | None) -> bool:
    return text is not None and any(ch not in WHITESPACE for ch in text)


def assemble(pages: dict[int, str | None]) -> tuple[str, list[int], list[int]]:
    nos = sorted(pages)
    texts = [pages[n] or "" for n in nos]
    starts, pos = [], 0
    for t in texts:
        starts.append(pos)
        pos += len(t) + 1
    return "\n".join(texts), starts, nos


def pieces(text: str, max_chars: int = 2000) -> list[str]:
    out = []
    for m in SENTENCE.finditer(text):
        s = m.group()
        out.extend(s[i:i + max_chars] for i in range(0, len(s), max_chars))
    return out


def bucket_vector(text: str, dims: int = 64) -> list[int]:
    v = [0] * dims
    for t in TOKEN.findall(text.lower()):
        v[int(hashlib.md5(t.encode("utf-8")).hexdigest()[:8], 16) % dims] += 1
    return v


def similarities(ps: list[str]) -> list[float | None]:
    vecs = [bucket_vector(p) for p in ps]
    out: list[float | None] = [None]
    for a, b in zip(vecs[1:], vecs[:-1]):
        na, nb = math.sqrt(sum(x * x for x in a)), math.sqrt(sum(x * x for x in b))
        out.append(sum(x * y for x, y in zip(a, b)) / (na * nb) if na and nb else None)
    return out[:len(ps)]


def chunks(text: str, starts: list[int] | None = None, nos: list[int] | None = None,
           threshold: float = 0.05, min_chars: int = 200, max_chars: int = 2000) -> list[dict]:
    ps = pieces(text, max_chars)
    sims = similarities(ps)
    groups: list[list[str]] = []
    size = 0
    for i, p in enumerate(ps):
        cut = i > 0 and (size + len(p) > max_chars or (sims[i] is not None and sims[i] < threshold and size >= min_chars))
        if i == 0 or cut:
            groups.append([])
            size = 0
        groups[-1].append(p)
        size += len(p)
    out, pos = [], 0
    for g in groups:
        body = "".join(g)
        c = {"text": body, "start_char": pos, "end_char": pos + len(body)}
        if starts is not None:
            c["start_page"] = nos[bisect.bisect_right(starts, pos) - 1]
            c["end_page"] = nos[bisect.bisect_right(starts, pos + len(body) - 1) - 1]
        out.append(c)
        pos += len(body)
    return out


def fetch(answers: list[dict] | None, retries: int = 3) -> dict:
    """Replay recorded answers: attempts, success, content and last status."""
    if not answers:
        return {"attempts": retries, "ok": False, "content": None, "last_status": None}
    last = None
    for k in range(retries):
        a = answers[min(k, len(answers) - 1)]
        last = a
        c = a["content"]
        if a["status"] == 200 and c is not None and (a["content_length"] is None or len(c) == a["content_length"]):
            return {"attempts": k + 1, "ok": True, "content": bytes(c), "last_status": 200}
    return {"attempts": retries, "ok": False, "content": None, "last_status": last["status"]}
