"""Property checks against brute-force Python versions on generated rows."""

import random
import re

from pyspark.sql import functions as F

from visalens.functions import employer_keys as K
from visalens.functions import taxonomy as TX
from visalens.operators.profiles import merge_profiles

TOKENS = [
    "java", "javascript", "c", "c++", "c/c++", "c#", "Go", "golang", "GoLang", "scala", "sql", "mysql", "python",
    "hive", "hbase", "react", "react native", "reactjs", "node.js", "nodejs", "express.js", ".net", "aws", "k8s",
    "google cloud", "gcp", "b.s.", "bs", "ba", "bachelor's", "master’s", "ms", "m.eng", "phd", "ph.d", "excel",
    ",", " ", "  ", "\n", "\t", "/", ".", "x", "inc", "(us)", "llc", "data", "global", "corp", " co ", "usa",
]


def python_pattern(p: str) -> str:
    return p.replace(r"\z", r"\Z")


def brute_mask(text, tags):
    if text is None:
        return 0
    low = text.lower()
    mask = 0
    for bit, tag in enumerate(tags):
        if re.search(python_pattern(tag.pattern), text if tag.on_original else low):
            mask |= 1 << bit
    return mask


def random_texts(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice(TOKENS) for _ in range(rng.randint(0, 8))) for _ in range(n)] + [None]


def test_masks_match_brute_force(spark):
    texts = random_texts(400, 7)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", *[TX.encode("t", tags).alias(n) for n, tags in
                          (("l", TX.LANGUAGES), ("s", TX.SKILLS), ("d", TX.DEGREES))]).collect()
    for row in got:
        assert row.l == brute_mask(row.t, TX.LANGUAGES), row.t
        assert row.s == brute_mask(row.t, TX.SKILLS), row.t
        assert row.d == brute_mask(row.t, TX.DEGREES), row.t


def brute_key(name, rules):
    out = name.lower()
    for p in rules.steps:
        out = re.sub(p.replace("(?s)", ""), "", out, flags=re.S)
    return out.strip("".join(chr(c) for c in range(0x21)))


def test_keys_match_brute_force(spark):
    names = [t.upper() for t in random_texts(300, 11) if t is not None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    for rules in (K.JOIN, K.PETITION, K.SALARY, K.AGGRESSIVE):
        for n, k in df.select("n", K.employer_key("n", rules)).collect():
            assert k == brute_key(n, rules), (rules.name, n)


def test_profiles_ignore_order_and_repeats(spark):
    rng = random.Random(3)
    rows = [(rng.choice("ABC"), rng.choice(["x", "y"]), rng.randrange(512), rng.randrange(1 << 31), rng.randrange(8))
            for _ in range(200)]
    schema = "company string, role string, language_mask long, skill_mask long, degree_mask long"
    a = merge_profiles(spark.createDataFrame(rows, schema)).collect()
    shuffled = rows[::-1] + rows[:50]
    b = merge_profiles(spark.createDataFrame(shuffled, schema).repartition(5)).collect()
    assert sorted(a) == sorted(b)
    for r in a:
        members = [x for x in rows if (x[0], x[1]) == (r.company, r.role)]
        for m in members:
            assert m[2] & r.language_mask == m[2] and m[3] & r.skill_mask == m[3] and m[4] & r.degree_mask == m[4]


def test_bucketed_top_k_matches_full_ranking(spark):
    from visalens.operators.profiling import top_k_per_group

    rng = random.Random(5)
    # One group holds most items, as a dominant value would.
    rows = [(0 if rng.random() < 0.8 else rng.randrange(1, 4), f"w{rng.randrange(3000)}", rng.randrange(20)) for _ in range(6000)]
    counts = spark.createDataFrame(rows, "g int, item string, score int").groupBy("g", "item").agg(F.max("score").alias("score"))
    got = sorted((r.g, r.rank, r.item) for r in top_k_per_group(counts, "g", "item", "score", 7, buckets=5).collect())
    expected = []
    for g, items in sorted({g: None for g, _, _ in rows}.items()):
        scored = sorted(((-s, it) for gg, it, s in (r for r in counts.collect()) if gg == g))[:7]
        expected += [(g, i + 1, it) for i, (_, it) in enumerate(scored)]
    assert got == sorted(expected)
