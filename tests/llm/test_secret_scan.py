"""Secret scan against plain searches.  All credentials are made up for the tests."""

import hashlib
import re

import pytest

from visalens.llm.secret_scan import ASSIGNED, BASE_RULES, RULES, Rule, candidates, secret_report, secrets
from visalens.llm.trigram_query import required

KEY = "AKIA" + "Q7" * 8
TEXTS = [
    None, "", "no secret here", "password = hunter22", "PassWd: 'abc'", "secret=token:abcdefgh", 'é😀 "api_key": "x/y+z=12" apikey=q.w-e_r',
    f"{KEY} and {KEY}X, AKIASHORT, akia{'q' * 20}", "0123456789abcdef01234567" * 3 + " 0123456789abcdef0123456", f"token={'ab' * 20} {'ab' * 20}",
    "ghp_" + "Zk" * 18 + " https://user:pw12@host/ -----BEGIN RSA PRIVATE KEY-----", "Paſſword=longenough passwor d=longenough", "x " * 50_000 + "token=abcdef\n" * 300,
]
PLAIN = {"assign": (ASSIGNED, 2, 6), "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}


def expected(text: str | None) -> list[str]:
    found = []
    for place, (kind, (pattern, group, least)) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text or "", re.ASCII):
            if len(match[group]) >= least:
                found.append((match.start(), place, f"{kind}:{match.start()}:{match.end()}"))
    return [place for _, _, place in sorted(found)]


@pytest.fixture(scope="module")
def docs(spark):
    """With columns whose names the operator uses for itself."""
    return spark.createDataFrame([(i, t, "k", "c") for i, t in enumerate(TEXTS)], "doc_id long, text string, kinds string, candidate string").repartition(3)


def test_base_rules_equal_a_plain_search(docs):
    got = {r.doc_id: r for r in secret_report(docs).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        places = expected(text)
        counts = tuple(sum(p.startswith(kind) for p in places) for kind in PLAIN)
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == counts
        assert got[i].base_sha256 == hashlib.sha256(",".join(places).encode()).hexdigest()
        assert set(places) <= set(got[i].spans.split(",")) | {""}
    assert got[10].spans == "github:0:40,login:46:59,private_key:65:96"


def test_repeated_and_missing_ids_and_empty_tables(spark):
    rows = [(1, "token=abcdef"), (1, "nothing"), (None, "xx secret: abcdef"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(len(r.spans) for r in secrets(docs).collect()) == [0, 0, 1, 1]
    assert secrets(docs.limit(0)).count() == 0


def test_required_trigrams():
    assert required("AKIA[A-Z0-9]{16,}") == [frozenset({"aki", "kia"})]
    assert required("(ab|x)c?d") is None and required("[0-9a-f]+") is None and required("(?i)a*") is None
    assert set(required("(abc|xyzw)[0-9]+")) == {frozenset({"abc"}), frozenset({"xyz", "yzw"})}
    assert required("ab(cd)+e") is None


def test_only_candidates_are_searched_and_rules_without_trigrams_search_all(docs):
    found = {r.doc_id: set(r.kinds) for r in candidates(docs, BASE_RULES).collect()}
    assert 8 not in found and found[7] == {"access"} and "assign" in found[3]
    own = secrets(docs, [Rule("digits", "[0-9]{3,}")]).filter("size(spans) > 0")
    assert {r.doc_id for r in own.collect()} == {i for i, t in enumerate(TEXTS) if re.search("[0-9]{3}", t or "")}


def test_plan_has_no_python(docs):
    plan = secret_report(docs, RULES)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
