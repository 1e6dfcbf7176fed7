"""Employer matching, skill bundles, filing checks and the salary model against plain Python.  All rows are made up."""

import datetime
import random
from itertools import combinations

import pytest

from visalens.operators import employer_matching, filing_checks, salary_model, skill_bundles
from visalens.sources.tables import SALARY_FILINGS, STATE_CODES, postings_raw, salary_filings
from visalens.sources.postings import decode_postings
from visalens.operators.profiles import job_profiles

DAY = datetime.date(2019, 5, 1)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def test_near_matches_equal_all_pairs(spark):
    draw = random.Random(2)
    name = lambda: "".join(draw.choices("zqé ", k=draw.randint(4, 7))).strip() or "zzzzz"
    filed, known = [name() for _ in range(400)], list({name() for _ in range(150)})
    table = lambda names: spark.createDataFrame([(n,) for n in [*names, None]], "employer string").repartition(3)
    got = {(r.filing_key, r.petition_key): r.filings for r in employer_matching.near_matches(table(filed), table(known)).collect()}
    lone = {n for n in filed if len(n) >= 5 and n not in known}
    assert got == {(a, b): filed.count(a) for a in lone for b in known if distance(a, b) == 1}
    assert len(got) > 20


def test_match_rates_have_every_rule_and_source(spark):
    table = lambda *names: spark.createDataFrame([(n,) for n in names], "name string")
    petitions = table("ACME INC", "ZOVEN DATA LLC", "DATA INC")
    rates = employer_matching.match_rates(petitions, {"filings": table("Acme, Inc.", "acme", None, "Nobody", "data"), "postings": table()})
    got = {(r.rule, r.source): tuple(r)[2:] for r in rates.collect()}
    assert len(got) == 8
    # "data" has an empty key, which matches nothing although a petition has it too.
    assert got["join", "filings"] == (4, 2, 1, 2, 0.5)
    assert got["join", "postings"] == (0, 0, 0, 0, None)


def test_bundles_equal_counting_all_subsets(spark, sf0001):
    postings = decode_postings(postings_raw(spark, sf0001))
    postings = postings.unionByName(postings.limit(7))
    adverts = [frozenset(r.tags) for r in skill_bundles.advert_tags(postings).collect()]
    for percent, least in ((10, 3), (4, 2)):
        counts = {}
        for tags in adverts:
            for size in range(1, len(tags) + 1):
                for subset in combinations(sorted(tags), size):
                    counts[subset] = counts.get(subset, 0) + 1
        names = lambda subset: ", ".join(skill_bundles.TAGS[i].name for i in subset)
        expected = {names(s): (len(s), n) for s, n in counts.items() if len(s) > 1 and n >= least and 100 * n >= percent * len(adverts)}
        rows = skill_bundles.skill_bundles(postings, percent, least).collect()
        assert {r.bundle: (r["size"], r.adverts) for r in rows} == expected and expected
        for r in rows:
            subset = next(s for s in counts if names(s) == r.bundle)
            chance = 1.0
            for i in subset:
                chance *= counts[(i,)] / len(adverts)
            assert r.lift == pytest.approx(r.adverts / len(adverts) / chance)
    assert skill_bundles.skill_bundles(postings.limit(0)).count() == 0


def test_filing_reasons(spark, tmp_path):
    early = DAY - datetime.timedelta(days=9)
    plain = ("A", "SOFTWARE", 100, "X CA", DAY, DAY, "CERTIFIED", "CA", 2019, 5)
    rows = [
        (1, *plain), (9, *plain), (5, *plain), (2, None, *plain[1:]), (3, None, *plain[1:]), (4, *plain[:2], 0, *plain[3:]), (6, *plain[:2], 1001, *plain[3:]),
        (7, *plain[:2], 1000, *plain[3:5], early, *plain[6:]), (8, *plain[:7], "ca", *plain[8:]), (10, *plain[:7], None, *plain[8:]), (11, *plain[:2], None, *plain[3:]),
    ]
    codes = spark.createDataFrame([("CA", "California", "state")] * 2, STATE_CODES)
    checked, quarantine = filing_checks.check_filings(spark.createDataFrame(rows, SALARY_FILINGS).repartition(3), codes, str(tmp_path / "out"))
    assert {r.row_index: r.reasons for r in quarantine.collect()} == {
        9: ["repeat"], 5: ["repeat"], 2: ["missing"], 3: ["missing", "repeat"], 4: ["no_salary"], 6: ["salary_too_high"],
        7: ["starts_before_submit"], 8: ["unknown_state"], 11: ["missing"],
    }
    assert sorted(r.row_index for r in checked.collect()) == [1, 10] and checked.columns == SALARY_FILINGS.names
    assert {r.reason: r.filings for r in filing_checks.filings_per_reason(quarantine).collect()}["repeat"] == 3


def test_salary_model_beats_the_median_and_keeps_copies_together(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    filings = salary_filings(spark, folder)
    profiles = job_profiles(postings_raw(spark, folder))
    estimates = salary_model.salary_model_job(filings, profiles, str(tmp_path), seed=3).toPandas()
    assert (estimates.expected_salary > 0).all() and estimates.expected_salary.max() < 1e7
    assert abs((estimates.part == "test").mean() - 0.2) < 0.05
    error = {r.estimate: r.median_error for r in spark.read.parquet(f"{tmp_path}/error").collect()}
    assert error["model"] <= 0.95 * error["median"]
    content = [c for c in filings.columns if c != "row_index"]
    parts = filings.join(spark.createDataFrame(estimates[["row_index", "part"]]), "row_index").groupBy(*content).agg({"part": "collect_set", "row_index": "count"})
    copies = parts.filter("`count(row_index)` > 1").collect()
    assert copies and all(len(r["collect_set(part)"]) == 1 for r in copies)
    again = salary_model.PipelineModel.load(f"{tmp_path}/model")
    assert again.transform(spark.read.parquet(f"{tmp_path}/rows").limit(3)).select("prediction").count() == 3
