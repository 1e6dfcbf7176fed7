"""Reports per skill on hand-built profiles and filings."""

import math

from helpers import rows_of
from visalens.operators import skill_reports

PROFILES = "company string, role string, language_mask long, skill_mask long, degree_mask long"
FILINGS = "employer_raw string, job_title string, base_salary long, state string, year int"


def test_skills_are_listed_by_group(spark):
    profiles = spark.createDataFrame([("Acme", "None", 1, 4097, 0), ("Acme", "Data Analyst", 1, 0, 0)], PROFILES)
    assert sorted(rows_of(skill_reports.profile_skill_lists(profiles))) == [
        ("Acme", "None", "Cloud Computing", ["AWS"]), ("Acme", "None", "Database", ["PostgreSQL"]),
    ]


def test_demand_then_and_now(spark):
    saved = spark.createDataFrame(
        # Acme's two rows are one profile; bits 0, 6 and 21 are AWS, PostgreSQL and TensorFlow, bit 1 has no name.
        [("Acme, Inc", "None", 1), ("Acme", "None", 64 | 2), ("Bolt", "None", 1 << 21), ("Bolt", "None", None), ("Gone", "None", 1), (None, "None", 1)],
        "company string, role string, skill_mask long",
    )
    now = spark.createDataFrame([("Acme", "None", 0, 1 | 1 << 29, 0), ("Bolt", "None", 0, 1, 0), ("New", "None", 0, 1, 0), (None, "None", 0, 1, 0)], PROFILES)
    got = {r[0]: r[1:] for r in rows_of(skill_reports.skill_demand_shift(saved, now))}
    assert len(got) == 17
    assert got["AWS"] == (2, 1, 2, 1, 0)
    assert got["PostgreSQL"] == (2, 1, 0, 0, 1)
    assert got["TensorFlow"] == (2, 1, 1, 1, 1)
    assert got["Redis"] == (2, 0, 0, 0, 0)
    none = skill_reports.skill_demand_shift(saved.limit(0), now)
    assert {r[1:] for r in rows_of(none)} == {(0, 0, 0, 0, 0)} and none.count() == 17


def test_pay_is_compared_within_role_state_and_year(spark):
    profiles = spark.createDataFrame(
        [("Acme", "Data Analyst", 4, 0, 0), ("ACME Inc", "Data Analyst", 4, 1, 0), ("Bolt", "Data Analyst", 0, 0, 0)], PROFILES
    )
    filings = spark.createDataFrame(
        [("acme", "DATA ANALYST", 200, "CA", 2015), ("acme", "DATA ANALYST", 50, "CA", 2015), ("bolt", "DATA ANALYST", 50, "CA", 2015),
         ("acme", "DATA ANALYST", 90, "NY", 2015), ("bolt", "DATA ANALYST", 30, "NY", 2015), ("bolt", "DATA ANALYST", 0, "NY", 2015),
         ("acme", "DATA ANALYST", 7, "TX", 2015), ("other", "DATA ANALYST", 7, "TX", 2015)],
        FILINGS,
    )
    got = {r[:2]: r[2:] for r in rows_of(skill_reports.skill_pay_comparison(filings, profiles))}
    assert len(got) == 40
    # CA: 100 against 50 with weight 2/3; NY: 90 against 30 with weight 1/2; nobody in TX is without.
    expected = math.exp((2 / 3 * math.log(2) + 1 / 2 * math.log(3)) / (2 / 3 + 1 / 2))
    for tag in (("language", "Python"), ("skill", "AWS")):
        assert got[tag][:2] == (3, 2) and math.isclose(got[tag][2], expected, rel_tol=1e-12)
    assert got["language", "C"] == (0, 0, None)


def test_returns_rank_within_their_level(spark):
    by_language = spark.createDataFrame([("C", 5.0), ("Go", 5.0), ("SQL", 2.0)], "language string, approvals_per_year double")
    by_skill = spark.createDataFrame([("AWS", 1.0)], "skill string, approvals_per_year double")
    stats = spark.createDataFrame(
        [("language", "SQL", 4, 10.0), ("language", "C", 2, 7.5), ("skill_group", "Database", 9, 1.0)],
        "level string, tag string, pairs long, median_salary double",
    )
    got = {r[:2]: r[2:] for r in rows_of(skill_reports.skill_return_report(by_language, by_skill, stats))}
    assert len(got) == 40
    assert got["language", "C"] == (5.0, 2, 7.5, 1, 2)
    assert got["language", "Go"] == (5.0, 0, None, 1, None)
    assert got["language", "SQL"] == (2.0, 4, 10.0, 3, 1)
    assert got["language", "Java"] == (0.0, 0, None, 4, None)
    assert got["skill", "AWS"] == (1.0, 0, None, 1, None) and got["skill", "Hive"][3] == 2
