"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton of all normalised items is small and sent to every task; documents
stream through it once, whatever the number of items, and the longest matching
length at each word tells which words repeat a passage of an item.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visalens.llm.automaton import SuffixAutomaton
from visalens.llm.storage import written

# Words are runs of digits, letters and non-ASCII characters; A-Z is lower-cased.
NORMALISE = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SHARD_WORDS = 500_000


def normalised_words(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(NORMALISE).split() if isinstance(text, str) else []


class ItemIndex:
    """Finds the passages of ``width`` words, or whole shorter items, that a document shares with test items."""

    def __init__(self, items: Sequence[tuple[object, str | None]], width: int) -> None:
        known = [(item, words) for item, text in items if (words := normalised_words(text))]
        self.width = width
        self.vocabulary = {word: word for _, words in known for word in words}
        self.automaton = SuffixAutomaton(width)
        for _, words in known:
            self.automaton.add(words)
        self.items: dict[int, set] = defaultdict(set)
        short: dict[int, dict[int, set]] = defaultdict(dict)
        for item, words in known:
            for at, matched, state in self.automaton.scan(words):
                if matched == width:
                    self.items[state].add(item)
                elif at == len(words) - 1:
                    short[state].setdefault(len(words), set()).add(item)
        # Each state also ends the short items of the states that it links to.
        self.short: dict[int, list[tuple[int, set]]] = {}
        if short:
            for state in range(len(self.automaton.link)):
                found, at = [], state
                while at > 0:
                    found += list(short[at].items()) if at in short else []
                    at = self.automaton.link[at]
                if found:
                    self.short[state] = found

    def match(self, words: Sequence[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans of words (first, end) that repeat items, merged where they touch, and those items."""
        spans: list[tuple[int, int]] = []
        items: set = set()
        for at, matched, state in self.automaton.scan(list(map(self.vocabulary.get, words))):
            longest = 0
            if matched == self.width:
                longest = matched
                items |= self.items[state]
            if state in self.short:
                for size, found in self.short[state]:
                    if size <= matched:
                        longest = max(longest, size)
                        items |= found
            if longest:
                first = at + 1 - longest
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, at + 1))
        return spans, items


def _shards(items: DataFrame) -> Iterator[tuple[list[tuple[object, str | None]], bool]]:
    """The test items in lists of about SHARD_WORDS words, the size bound of what is broadcast, and whether it is the last."""
    size = F.coalesce(F.length("text"), F.lit(0))
    total = items.agg(F.sum(size)).first()[0] or 0
    count = max(1, -(-total // (6 * SHARD_WORDS)))
    shard = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    for k in range(count):
        yield [tuple(r) for r in items.filter(shard == k).select("item_id", "text").collect()], k + 1 == count


def matched_passages(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """doc_id, text, n_words, spans and items of every document of ``docs``.

    ``spans`` are the runs of words, [first, end) in turn, that repeat ``width``
    consecutive words of an item in ``items`` (item_id, text), or a whole shorter
    item.  ``items`` lists the items met, as strings.  Null texts have no words.
    """
    spark = docs.sparkSession
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast("array<int>").alias("spans"), F.array().cast("array<string>").alias("items"))
    for shard, last in _shards(items):
        index = spark.sparkContext.broadcast(ItemIndex(shard, width))

        def match(frames: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for frame in frames:
                counts, spans, names = [], [], []
                for text, old_spans, old_items in zip(frame["text"], frame["spans"], frame["items"]):
                    words = normalised_words(text)
                    new_spans, new_items = index.value.match(words)
                    counts.append(len(words))
                    spans.append([*old_spans, *(x for span in new_spans for x in span)])
                    names.append(sorted({*old_items, *map(str, new_items)}))
                yield frame.assign(n_words=counts, spans=spans, items=names)

        found = found.mapInPandas(match, found.schema)
        if not last:
            found = written(found, "passages")
    return found


def hit_words(spans: Sequence[int]) -> list[tuple[int, int]]:
    """Spans of several passes merged into disjoint (first, end), in order."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(zip(spans[::2], spans[1::2])):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((int(first), int(end)))
    return out


def contamination_report(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """doc_id, n_words, n_hit (words inside repeated passages) and items, for every document."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            hits = [sum(b - a for a, b in hit_words(spans)) for spans in frame["spans"]]
            yield frame[["doc_id", "n_words", "items"]].assign(n_hit=hits)

    found = matched_passages(docs, items, width).select("doc_id", "n_words", "spans", "items")
    return found.mapInPandas(count, "doc_id long, n_words long, n_hit long, items array<string>")


def without_spans(text: str, spans: Sequence[tuple[int, int]], word: re.Pattern) -> str:
    """``text`` without the given runs of words and the white space behind them."""
    places = [m.span() for m in word.finditer(text)]
    out, at = [], 0
    for first, end in spans:
        out.append(text[at : places[first][0]])
        at = places[end - 1][1]
        while at < len(text) and text[at].isspace():
            at += 1
    return "".join([*out, text[at:]])


def remove_benchmark_passages(docs: DataFrame, items: DataFrame, width: int = 10, max_share: float = 0.5) -> DataFrame:
    """``docs`` with passages of test items cut out of the texts.

    A document of which more than ``max_share`` of the words repeat items is
    dropped.  Documents without a repeated passage stay as they are, null texts too.
    """
    names = docs.columns
    found = matched_passages(docs.select("doc_id", "text"), items, width).filter(F.size("spans") > 0)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts, keep = [], []
            for text, n_words, spans in zip(frame["text"], frame["n_words"], frame["spans"]):
                hit = hit_words(spans)
                keep.append(sum(b - a for a, b in hit) <= max_share * n_words)
                texts.append(without_spans(text, hit, WORD))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "_cut": texts, "_keep": keep})

    changed = written(found.mapInPandas(cut, "doc_id long, _cut string, _keep boolean"), "cut")
    joined = docs.join(changed, "doc_id", "left").filter(F.coalesce("_keep", F.lit(True)))
    return joined.withColumn("text", F.coalesce("_cut", "text")).select(*names)
