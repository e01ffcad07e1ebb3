"""Exact dedup, line dedup and personal data against plain-Python answers on made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from tiffin.llm.exact_dedup import exact_groups
from tiffin.llm.line_dedup import drop_repeated_lines
from tiffin.llm.pii import personal_data

SPACE = r"[\x20\x09-\x0D]+"
SCHEMA = "text string, doc_id long, bytes int, lines string, h1 long"


def frame(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(t, i * 3 + 1, i, "x", None) for i, t in enumerate(texts)], SCHEMA)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_groups(spark):
    rng = random.Random(1)
    texts = [None, "", " ", "\n\t ", "a b", "a  b", "a b", "b a", "a b ", "é", "é", "x" * 200_000, "x" * 200_000]
    texts += ["".join(rng.choice("ab \n") for _ in range(6)) for _ in range(300)]
    texts += ["same prefix " * 20 + str(i % 7) for i in range(50)]
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub(SPACE, " ", t or "")].append(i * 3 + 1)
    want = {i: (min(ids), len(ids), i == min(ids), sha(k)) for k, ids in groups.items() for i in ids}
    got = exact_groups(frame(spark, texts)).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in got} == want
    assert exact_groups(frame(spark, ["x"]).limit(0)).count() == 0


def line_key(line):
    key = line.strip(" \t\n\x0b\f\r")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in key)


@pytest.mark.parametrize("batches", [1, 4, 9])
def test_repeated_lines(spark, batches):
    rng = random.Random(2)
    pool = ["Line number %d of the pool, long enough" % i for i in range(12)] + ["short", "", "É" * 20, "é" * 20, "　" * 21]
    texts = [None, "", "\n", "\n\n", "only line that is long enough here\r"]
    texts += ["\n".join(rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str])(rng.choice(pool)) for _ in range(rng.randrange(9))) for _ in range(60)]
    texts += ["everybody has this line, and twice\n" * 2 + str(i) for i in range(40)]
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            if len(line_key(line)) >= 20:
                holders[line_key(line)].add(i * 3 + 1)
    want = {}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(holders.get(line_key(x), ())) < 3 or max(holders[line_key(x)]) == i * 3 + 1]
        want[i * 3 + 1] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    got = drop_repeated_lines(frame(spark, texts), batches=batches).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in got} == want
    assert drop_repeated_lines(frame(spark, ["x"]).limit(0)).count() == 0


def luhn(digits):
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


CHECKS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_base_kinds_match_the_plain_patterns(spark):
    # Contacts and numbers below are made up for the test; the card numbers are published test numbers.
    rng = random.Random(5)
    parts = ["a.b@c.de", "@", ".", "x", "é", "𝄞", " ", "-", "_", "+49 (30) 123-4567", "10.0.0.255", "1.2.3.4.5.6.7.8", "256.1.1.1",
             "0000001.2.3.4", "4111 1111 1111 1111", "5500-0000-0000-0004", "4111111111111112", "12", "+1", "+", "a@b", "a@b.c_d@e.f", "1.1"]
    texts = [None, "", *("".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(500))]
    texts += ["1" * 100_000, "1 " * 50_000, "a." * 50_000 + "@" + "b." * 50_000 + "c", "+1" + " " * 50_000, "x" * 100_000 + "@"]
    got = {r.doc_id: r.spans for r in personal_data(frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        short = len(text or "") < 10_000  # the plain e-mail pattern is quadratic on the long ones
        for kind, (pattern, ok) in CHECKS.items():
            if short or kind in ("card", "phone"):
                want = [m.span() for m in re.finditer(pattern, text or "") if ok(m.group())]
                assert [(s.start, s.end) for s in got[i * 3 + 1] if s.kind == kind] == want, (kind, text)


def test_checksum_and_context_decide_added_kinds(spark):
    # Published example account numbers and a made-up id.
    texts = ["IBAN GB82 WEST 1234 5698 7654 32.", "GB82WEST12345698765432", "GB83WEST12345698765432", "ssn 123-45-6789", "code 123-45-6789"]
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind in ("iban", "national_id")] for r in personal_data(frame(spark, texts)).collect()}
    assert [got[i * 3 + 1] for i in range(5)] == [[("iban", 5, 32)], [("iban", 0, 22)], [], [("national_id", 4, 15)], []]
    scores = {r.doc_id: r.spans[0].score for r in personal_data(frame(spark, ["mail a@b.cd", "a@b.cd"])).collect()}
    assert scores[1] > scores[4]


def test_lines_of_repeated_ids(spark):
    shared = "a line that three documents share"
    texts = [(1, f"{shared}\nfirst"), (1, f"{shared}\nfirst"), (1, f"second\n{shared}"), (2, shared), (3, shared)]  # made up
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    found = sorted((r.doc_id, r.n_lines, r.n_dropped, r.kept_text) for r in drop_repeated_lines(docs).collect())
    assert found == [(1, 2, 1, "first"), (1, 2, 1, "first"), (1, 2, 1, "second"), (2, 1, 1, ""), (3, 1, 0, shared)]
