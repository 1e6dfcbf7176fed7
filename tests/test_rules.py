"""Employer keys, roles, tags and decoders on hand-built rows, odd rows included."""

import pytest
from pyspark.sql import functions as F

from visalens.functions import employer_keys as K
from visalens.functions import taxonomy as TX
from visalens.functions.roles import filing_role, harmonized_role, posting_role


def one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def mapped(df, expr):
    return {r[0]: r[1] for r in df.select(df.columns[0], expr.alias("out")).collect()}


@pytest.mark.parametrize(
    "rules,cases",
    [
        (K.JOIN, {
            "ACME TECHNOLOGIES, INC.": "acme", "ACME (US) LTD": "acme", "ACME LLP": "acme",
            "LINCOLN LLC": "loln", "GLOBAL DATA INC": "", "A & B": "a  b",
            "\tACME\tLLC  ": "acme", None: None,
        }),
        (K.PETITION, {
            "AMAZON.COM SERVICES LLC": "amazon", "AMAZON.COM.KYDC LLC": "amazoncomkydc", "ACME LLP": "acme",
        }),
        (K.SALARY, {"MICROSOFT CORPORATION": "micro", "ACME LLP": "acme l", "ACMESOFT INC": "acme"}),
        (K.AGGRESSIVE, {"IBM CORPORATION": "ibm oration", "AMAZON.COM SERVICES LLC": "amazon", "PRINCETON DATA CO": "preton"}),
    ],
)
def test_employer_keys(spark, rules, cases):
    df = one_col(spark, list(cases))
    assert mapped(df, K.employer_key("v", rules)) == cases


def test_petition_key_has_no_symbols(spark):
    df = one_col(spark, ["A.B&C, INC./D*E^F@G#H$I%J!K?L-M"])
    (key,) = df.select(K.employer_key("v", K.PETITION)).first()
    assert not any(ch in key for ch in ".&,-/*^@#$%!?")


def test_brand_alias_first_match_and_idempotent(spark):
    df = one_col(spark, ["amazoncomkydc", "amazonic ventures", "ibm", "googlemicrosoft", ""])
    got = mapped(df, K.brand_alias("v"))
    assert got == {"amazoncomkydc": "amazon", "amazonic ventures": "amazon", "ibm": "ibm", "googlemicrosoft": "google", "": ""}
    twice = df.select(K.brand_alias("v").alias("v")).select(K.brand_alias("v")).collect()
    assert sorted(r[0] for r in twice) == sorted(got.values())


def test_tidy_company_keeps_case(spark):
    df = one_col(spark, ["Acme Technologies, Inc.", "Princeton Inc", "  Zoven\t"])
    assert mapped(df, K.tidy_company("v")) == {
        "Acme Technologies, Inc.": "Acme Technologies .", "Princeton Inc": "Preton", "  Zoven\t": "Zoven",
    }


def test_roles(spark):
    titles = one_col(spark, ["Software Analyst", "Machine Learning Scientist", "Data Engineer", "ML machine person"])
    assert mapped(titles, posting_role("v")) == {
        "Software Analyst": "Software Engineer", "Machine Learning Scientist": "Data Scientist",
        "Data Engineer": "None", "ML machine person": "Machine Learning Engineer",
    }
    filings = one_col(spark, ["SOFTWARE DEVELOPER II", "SENIOR SOFTWARE ENGINEER", "Software Engineer", " DATA ANALYST", "DATA ANALYST I"])
    assert mapped(filings, filing_role("v")) == {
        "SOFTWARE DEVELOPER II": "SOFTWARE ENGINEER", "SENIOR SOFTWARE ENGINEER": "NONE",
        "Software Engineer": "NONE", " DATA ANALYST": "NONE", "DATA ANALYST I": "DATA ANALYST",
    }
    roles = one_col(spark, ["Machine Learning Engineer", "NONE", "None", "SOFTWARE ENGINEER"])
    assert mapped(roles, harmonized_role("v")) == {
        "Machine Learning Engineer": "data engineer", "NONE": "none", "None": "none", "SOFTWARE ENGINEER": "software engineer",
    }


@pytest.mark.parametrize(
    "tags,cases",
    [
        (TX.LANGUAGES, {"JavaScript": 16, "C/C++": 3, "scalable MySQL": 320, "Golang": 32, "We use Go daily": 32,
                        "c": 0, "x, c": 1, "c, go": 1, "java and javascript": 24, "PHP, Ruby": 0, "GO": 0, "": 0, None: 0}),
        (TX.SKILLS, {"Hive": 16384, "HBase": 262144, "React": 0, "React Native": 134217728, "google  cloud": 4,
                     "node.js and nodejs": 1 << 23, "K8s": 512, ".NET": 1 << 19}),
        (TX.DEGREES, {"BS/MS or Ph.D.": 7, "MS Excel": 2, "BS": 0, "a BS": 1, "Bachelor's degree": 1, "master’s": 0,
                      "a master’s": 2, "PhD": 4}),
    ],
)
def test_tag_masks(spark, tags, cases):
    df = one_col(spark, list(cases))
    assert mapped(df, TX.encode("v", tags)) == cases


def test_decode_round_trips_masks(spark):
    masks = [0, 1, 5, 2**31 - 1, 8389632, 1 << 30]
    df = spark.createDataFrame([(m,) for m in masks], "m long")
    rows = df.select("m", TX.decode("m", TX.SKILLS).alias("names"), TX.decode_groups("m").alias("groups")).collect()
    index = {t.name: i for i, t in enumerate(TX.SKILLS)}
    for m, names, groups in rows:
        assert sum(1 << index[n] for n in names) == m
        assert groups == [g for g in TX.SKILL_GROUPS if m & TX.group_bits(TX.SKILLS, g)]
    (groups,) = df.filter(F.col("m") == 8389632).select(TX.decode_groups("m")).first()
    assert groups == ["DevOp", "Back end"]


def test_decode_one_group(spark):
    last = TX.SKILLS[-1]
    members = [t.name for t in TX.SKILLS if t.group == last.group]
    df = spark.createDataFrame([((1 << len(TX.SKILLS)) - 1,), (1 << (len(TX.SKILLS) - 1),), (0,)], "m long")
    got = [r[0] for r in df.select(TX.decode("m", TX.SKILLS, last.group)).collect()]
    assert got == [members, [last.name], []]


def test_legacy_decoder(spark):
    df = spark.createDataFrame([(32768,), (0,), (2,), (1 | (1 << 22),)], "m long")
    got = {r[0]: (r[1], r[2]) for r in df.select("m", *TX.decode_legacy("m")).collect()}
    assert got[32768] == (["Node.JS"], ["Back-end"])
    assert got[0] == ([], [])
    assert got[2] == ([], ["Big Data"])
    assert got[1 | (1 << 22)] == (["AWS", "Scikit-learn"], ["AWS", "DL/ML"])


def test_taxonomies_as_first_written(spark):
    df = one_col(spark, ["We use Go daily", "We use Go\n", "Hive", "HBase"])
    langs = mapped(df, TX.encode("v", TX.LANGUAGES_AS_WRITTEN))
    assert langs["We use Go daily"] == 0 and langs["We use Go\n"] == 32
    skills = mapped(df, TX.encode("v", TX.SKILLS_AS_WRITTEN))
    assert skills["Hive"] == 278528 and skills["HBase"] == 0


def test_patterns_look_for_a_letter_first_and_then_back(spark):
    slow = [t.name for t in TX.LANGUAGES + TX.SKILLS + TX.DEGREES if t.pattern.startswith(("(", "[^", r"[\s", r"\A"))]
    assert not slow
    texts = {
        "c": 0, "c,": 1, " c": 1, "xc ": 0, "c/c++": 3, "Go": 32, "go": 0, "xGo": 0, "Go,": 32, "golang": 32, "Gone": 0,
    }
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    assert {r.v: r.m for r in df.select("v", TX.encode("v", TX.LANGUAGES).alias("m")).collect()} == texts
    texts = {"bs": 0, "bs ": 1, " b.s.": 1, "abs ": 0, "é bachelor’s/": 1, "ms": 0, "m.eng,": 2, "(ms": 2, "items ": 0, "bs ms.": 3}
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    assert {r.v: r.m for r in df.select("v", TX.encode("v", TX.DEGREES).alias("m")).collect()} == texts
