import random
import re

from paperlake.llm.pii import _filter, _seeds, find_base, personal_data

SCHEMA = "doc_id long, text string, base string, kind int"


def luhn(digits):
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v - 9 * (v > 9) for v in values) % 10 == 0


def plain_base(text):
    """Every match of the four patterns that passes its check."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    checks = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(n) <= 255 for n in m[0].split("."))),
        (r"[0-9]([ -]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)]
    return sorted((k, m.start(), m.end()) for k, (p, ok) in enumerate(checks) for m in re.finditer(p, text) if ok(m))


def test_base_equals_the_patterns():
    # invented identifiers
    parts = ["a", "b.c", "@", "@d.org", ".", "-", " ", "+", "(", ")", "1", "25", "255", "256", "4111 1111 1111 1111", "0", "+1 555 0100 200",
             "10.0.0.1", "é", "٣", "\n", "%", "_", "0000"]
    rng = random.Random(7)
    for _ in range(30_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        assert find_base(text) == plain_base(text), text


def test_words_after_a_pattern_that_holds_are_found(spark):
    # invented addresses; the last two have a form that no pattern of characters describes
    rows = [(i, f"Please write to user{i}@mail.example today") for i in range(12)]
    rows += [(20, "Please write to user20(at)mail.example today"), (21, "Please write to user21#mail today"), (22, "It was built in 1999 or 2001x there"),
             (23, None), (24, ""), (None, "write to user3@mail.example"), (25, "x" * 300_000 + " 12345x")]
    found = {r.doc_id: r for r in personal_data(spark.createDataFrame([(i, t, "x", 1) for i, t in rows], SCHEMA)).collect()}
    assert len(found) == len(rows)
    for i, text in rows:
        assert [tuple(s) for s in found[i].base] == plain_base(text or "")
    words = {i: [text[s.start:s.end] for s in found[i].found] for i, text in rows if text}
    assert words.pop(20) == ["user20(at)mail.example"] and words.pop(21) == ["user21#mail"]
    assert not any(words.values())


def test_empty_table(spark):
    assert personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_finds_support_further_patterns(spark):
    """Invented people. Handles are found after 'reach me', and lead on to what else follows 'known as'."""
    names = ["quickfox", "Old Tom", "bluebird", "Ann Lee", "redpanda", "greyowl", "tinbox", "Ivy"]
    rows = [f"You can reach me (mailto:user{i}@mail.example) any time" for i in range(80)]
    rows += [f"You can reach me {n}, any time" for n in names] + ["You can reach me 030 123 456, or not"]
    rows += [f"On the forum known as {n}." for n in names] + ["On the forum known as silverfish."]
    rows += [f"It rained in {w} all day" for w in ("spring", "Rome", "may", "2001", "town", "June")] + [rows[80], ""]
    found = personal_data(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(rows)], SCHEMA)).collect()
    assert len(found) == len(rows)
    got = {r.doc_id: [rows[r.doc_id][s.start:s.end] for s in r.found] for r in found if r.found}
    want = {80 + i: [n] for i, n in enumerate(names)} | {88: ["030 123 456"]}
    want |= {89 + i: [n] for i, n in enumerate([*names, "silverfish"])} | {len(rows) - 2: [names[0]]}
    assert got == want


def test_context_starts_before_the_whole_word():
    # invented addresses
    for text in ("write to a@b.c", "Write  to\n<a@b.c>,d@e.f", "x write to mailto:a@b.c;a@b.c"):
        assert [(s["context"], s["word"]) for s in _seeds(text, find_base(text))] == [("write to", "a@b.c")]
    assert _seeds("to a@b.c", find_base("to a@b.c")) == []


def test_filters_pass_every_listed_string(spark):
    passes = _filter(spark.range(20_000).selectExpr("concat('é', id) AS s"))
    assert all(passes(f"é{i}") for i in range(20_000))
    assert sum(passes(f"other {i}") for i in range(20_000)) < 3000
