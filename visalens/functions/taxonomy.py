"""Tag taxonomies: which text patterns set which bit, and what each bit is called.

A posting is tagged with three bit masks (languages, skills, degrees).  A
taxonomy is data: an ordered tuple of ``Tag`` entries, bit ``i`` being entry
``i``.  ``encode`` turns a taxonomy into one Column expression (an OR of
``when(rlike, 1 << bit)`` terms) and ``decode`` turns a mask back into the
array of names in bit order, so encoding and decoding can never disagree.

Patterns apply to the lower-cased description unless ``on_original`` is set.
``^`` and ``$`` are written as ``\\A`` and ``\\z``: the ends of the whole text.
A pattern begins with the letter it looks for and then looks back at what must
stand before, as most places of a text are then passed over at the first letter.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from visalens.functions.sql_text import ident, quote


@dataclass(frozen=True)
class Tag:
    name: str
    pattern: str
    group: str | None = None
    on_original: bool = False


# Programming languages, bits 0-8.
LANGUAGES = (
    Tag("C", r"c(/c\+\+|(?<![^\s,]c)[\s,]|(?<=[\s,]c)\z)"),
    Tag("C++", r"c\+\+"),
    Tag("Python", r"python"),
    Tag("Java", r"java(?!script)"),
    Tag("Javascript", r"javascript"),
    Tag("Go", r"[Gg]o([Ll]ang|(?<=Go)(?<![^\s,]Go)(?![^\s,]))", on_original=True),
    Tag("Scala", r"scala"),
    Tag("C#", r"c#"),
    Tag("SQL", r"sql"),
)

# Flag-column names for the nine language bits, in bit order.
LANGUAGE_FLAG_COLUMNS = ("c", "cpp", "python", "java", "javascript", "go", "scala", "csharp", "sql")

CLOUD, BIG_DATA, DEVOP, DATABASE = "Cloud Computing", "Big Data", "DevOp", "Database"
BACK_END, FRONT_END, DEEP_LEARNING = "Back end", "Front end", "Deep Learning"
SKILL_GROUPS = (CLOUD, BIG_DATA, DEVOP, DATABASE, BACK_END, FRONT_END, DEEP_LEARNING)

# Tools and frameworks, bits 0-30, with their groups.
SKILLS = (
    Tag("AWS", r"aws", CLOUD),
    Tag("Azure", r"azure", CLOUD),
    Tag("GCP", r"gcp|google\s*cloud", CLOUD),
    Tag("Kafka", r"kafka", BIG_DATA),
    Tag("Elasticsearch", r"elasticsearch", BIG_DATA),
    Tag("Spark", r"spark", BIG_DATA),
    Tag("Hadoop", r"hadoop", BIG_DATA),
    Tag("MapReduce", r"mapreduce", BIG_DATA),
    Tag("Docker", r"docker", DEVOP),
    Tag("Kubernetes", r"k8s|kubernetes", DEVOP),
    Tag("Jenkins", r"jenkins", DEVOP),
    Tag("Maven", r"maven", DEVOP),
    Tag("PostgreSQL", r"postgres", DATABASE),
    Tag("MySQL", r"mysql", DATABASE),
    Tag("Hive", r"hive", DATABASE),
    Tag("MongoDB", r"mongo", DATABASE),
    Tag("Cassandra", r"cassandra", DATABASE),
    Tag("Redis", r"redis", DATABASE),
    Tag("HBase", r"hbase", DATABASE),
    Tag(".NET", r"\.net", BACK_END),
    Tag("Django", r"django", BACK_END),
    Tag("Flask", r"flask", BACK_END),
    Tag("Spring", r"spring", BACK_END),
    Tag("Node.JS", r"node\.?js", BACK_END),
    Tag("Express.JS", r"express\.?js", BACK_END),
    Tag("Angular.JS", r"angular", FRONT_END),
    Tag("Vue.JS", r"vue", FRONT_END),
    Tag("React.JS/React Native", r"react(\.?js|\s+native)", FRONT_END),
    Tag("Pytorch", r"pytorch", DEEP_LEARNING),
    Tag("TensorFlow", r"tensorflow", DEEP_LEARNING),
    Tag("MXNet", r"mxnet", DEEP_LEARNING),
)

# Degrees, bits 0-2.  A bachelor or master token must follow a non-letter
# (or the start) and precede white space, ',', '.', '/' or the end.
_BS = r"(\.*[as]\.*|achelor['’s]*)"
_MS = r"(\.*s\.*|\.*eng|aster['’s]*)"
DEGREES = (
    Tag("BS", rf"b((?<![a-z]b){_BS}[\s,./]|(?<=[^a-z]b){_BS}\z)"),
    Tag("MS", rf"m((?<![a-z]m){_MS}[\s,./]|(?<=[^a-z]m){_MS}\z)"),
    Tag("PHD", r"ph\.*d"),
)

# The taxonomies exactly as first written, kept for comparing results with
# earlier runs: bare "Go" counts only at the very end of the text, and the
# HBase bit tests for "hive".
LANGUAGES_AS_WRITTEN = tuple(
    Tag("Go", r"[Gg]o[Ll]ang|[\s,]Go[\s,]+\z", on_original=True) if t.name == "Go" else t for t in LANGUAGES
)
SKILLS_AS_WRITTEN = tuple(Tag("HBase", r"hive", t.group) if t.name == "HBase" else t for t in SKILLS)

# The older 23-bit skill layout, kept to read masks saved before the
# 31-bit taxonomy.  Bits 1-5 carry a group but no name.
LEGACY_GROUP_RANGES = (
    ("AWS", 0, 0),
    ("Big Data", 1, 3),
    ("Container", 4, 5),
    ("Database", 6, 10),
    ("Back-end", 11, 16),
    ("Front-end", 17, 19),
    ("DL/ML", 20, 22),
)
LEGACY_SKILL_NAMES = (
    "AWS", None, None, None, None, None,
    "PostgreSQL", "MySQL", "MongoDB", "Cassandra", "Redis",
    ".NET", "Django", "Flask", "Spring", "Node.JS", "Express.JS",
    "Angular.JS", "Vue.JS", "React.JS/React Native",
    "Pytorch", "Tensorflow", "Scikit-learn",
)


def _ref(c: str) -> str:
    return ident(c)


PLAIN = re.compile(r"([\w #,/-]|\\\W)+")


def found_sql(subject: str, pattern: str) -> str:
    """SQL test whether a pattern occurs.  Most patterns are plain words, for which a text search is far cheaper."""
    ways = pattern.split("|") if not re.search(r"[(\[]", pattern) else [pattern]
    plain = [way for way in ways if PLAIN.fullmatch(way)]
    tests = [f"contains({subject}, {quote(re.sub(r'\\(\W)', r'\1', way))})" for way in plain]
    if rest := [way for way in ways if way not in plain]:
        tests.append(f"{subject} RLIKE {quote('|'.join(rest))}")
    return f"({' OR '.join(tests)})"


def encode_sql(text: str, tags: tuple[Tag, ...], lowered: str | None = None) -> str:
    """SQL text of the bit mask of ``tags`` found in the column ``text``.

    ``lowered`` names a column that already holds the lower-cased text.
    """
    original = _ref(text)
    low = _ref(lowered) if lowered else f"lower({original})"
    terms = []
    for bit, tag in enumerate(tags):
        subject = original if tag.on_original else low
        terms.append(f"CASE WHEN coalesce({found_sql(subject, tag.pattern)}, false) THEN {1 << bit}L ELSE 0L END")
    return " | ".join(terms)


def encode(text: str, tags: tuple[Tag, ...], lowered: str | None = None) -> Column:
    """Bit mask (bigint) of the tags whose pattern occurs in ``text``; null text gives 0."""
    return F.expr(encode_sql(text, tags, lowered))


def has_bit_sql(mask: str, bit: int) -> str:
    """SQL test of one bit of the mask expression or column name ``mask``."""
    return f"(shiftright({mask}, {bit}) & 1) = 1"


def has_bit(mask: str, bit: int) -> Column:
    return F.expr(has_bit_sql(_ref(mask), bit))


def group_bits(tags: tuple[Tag, ...], group: str) -> int:
    """The mask with every bit of ``group`` set."""
    return sum(1 << i for i, t in enumerate(tags) if t.group == group)


def has_group(mask: str, tags: tuple[Tag, ...], group: str) -> Column:
    return F.expr(f"({_ref(mask)} & {group_bits(tags, group)}L) != 0")


def _named_array(items: list[tuple[str, str]]) -> Column:
    cases = ", ".join(f"CASE WHEN {cond} THEN {quote(name)} END" for cond, name in items)
    return F.expr(f"filter(array({cases}), x -> x IS NOT NULL)")


def decode(mask: str, tags: tuple[Tag, ...], group: str | None = None) -> Column:
    """Names of the set bits, in bit order; with ``group``, only those of that group.

    ``tags`` is always the whole taxonomy, since a tag's place in it is its bit.
    """
    m = _ref(mask)
    return _named_array([(has_bit_sql(m, i), t.name) for i, t in enumerate(tags) if group in (None, t.group)])


def decode_groups(mask: str, tags: tuple[Tag, ...] = SKILLS) -> Column:
    """Groups with at least one set bit, each once, in group order."""
    m = _ref(mask)
    groups = dict.fromkeys(t.group for t in tags if t.group)
    return _named_array([(f"({m} & {group_bits(tags, g)}L) != 0", g) for g in groups])


def decode_legacy(mask: str) -> tuple[Column, Column]:
    """(skill names, groups) of a mask in the older 23-bit layout."""
    m = _ref(mask)
    names = _named_array([(has_bit_sql(m, i), n) for i, n in enumerate(LEGACY_SKILL_NAMES) if n])
    groups = []
    for g, lo, hi in LEGACY_GROUP_RANGES:
        bits = sum(1 << i for i in range(lo, hi + 1))
        groups.append((f"({m} & {bits}L) != 0", g))
    return names, _named_array(groups)


def tag_table(tags: tuple[Tag, ...]) -> list[tuple[int, str, str | None]]:
    """(bit, name, group) rows of a taxonomy, for small dimension tables."""
    return [(i, t.name, t.group) for i, t in enumerate(tags)]
