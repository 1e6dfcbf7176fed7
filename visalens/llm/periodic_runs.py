"""Periodic runs in documents, found by internal pattern matching.

A run is a stretch of words that repeats itself, such as a phrase that a broken
page or a looping model prints over and over.  Texts are cut into dyadic blocks:
of 1, 2, 4, ... words, each beginning at a multiple of its length.  A run of
period q covers a block of at least q and less than 2q words whose next or
previous occurrence lies exactly q words away.  Occurrences of a block are a range
of the suffix array, and a wavelet tree over that array tells the nearest ones on
both sides.  Neighbouring blocks with equal distances form an arithmetic
progression, which is then extended word by word to the whole run.

All blocks of many documents are looked up at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visalens.llm.token_hash import BASE, U, mix, slices, word_hashes

#: A run has its period at least so many times, and at least so many words.
REPEATS = 4
SHORTEST = 6


class WaveletTree:
    """Order statistics over ranges of an array of distinct numbers below its length, for many queries at once."""

    def __init__(self, values: np.ndarray) -> None:
        self.levels = []
        for bit in range(max(len(values) - 1, 1).bit_length() - 1, -1, -1):
            one = (values >> bit & 1).astype(bool)
            zeros = np.zeros(len(values) + 1, np.int32)
            np.cumsum(~one, out=zeros[1:])
            self.levels.append((bit, zeros, int(zeros[-1])))
            values = np.concatenate([values[~one], values[one]])

    def below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many numbers in [low, high) are smaller than ``value``."""
        count = np.zeros(len(low), np.int32)
        for bit, zeros, total in self.levels:
            a, b, one = zeros[low], zeros[high], (value >> bit & 1).astype(bool)
            count += np.where(one, b - a, 0)
            low, high = np.where(one, total + low - a, a), np.where(one, total + high - b, b)
        return count

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The k-th smallest number in [low, high), from 0."""
        value = np.zeros(len(low), np.int32)
        for bit, zeros, total in self.levels:
            a, b = zeros[low], zeros[high]
            one = k >= b - a
            k = np.where(one, k - (b - a), k)
            value |= one.astype(np.int32) << bit
            low, high = np.where(one, total + low - a, a), np.where(one, total + high - b, b)
        return value


def fewest(size: int) -> int:
    """How often a block of that many words occurs at least in a run whose period is at most that and more than half of it."""
    return min((max(REPEATS * q, SHORTEST) - size + 1) // q for q in range(size // 2 + 1, size + 1)) if size < 64 else REPEATS - 2


def sorted_blocks(words: np.ndarray, text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """The suffix array of all texts, and (size, first words, range) of the blocks that could lie in a run.

    Suffixes are sorted by their first 1, 2, 4, ... words.  Texts never share a
    word here, so a range holds suffixes of one text only; those that are alone in
    theirs need no further sorting.
    """
    n, ends = len(words), starts[1:][text]
    place = np.arange(n) - starts[text]
    key = mix(words + text.astype(U) * BASE)
    order = np.argsort(key).astype(np.int32)
    slots, rank, blocks, size = np.arange(n), np.empty(n, np.int64), [], 1
    sorted_key = key[order]
    while True:
        # ``order[slots]`` has just been sorted by ``sorted_key``: equal keys form a range.
        first = np.flatnonzero(np.concatenate([[True], sorted_key[1:] != sorted_key[:-1]]))
        count = np.diff(np.append(first, len(slots)))
        low, many = np.repeat(slots[first], count), np.repeat(count, count)
        at = order[slots]
        rank[at] = low
        whole = (many >= fewest(size)) & (place[at] % size == 0) & (at + size <= ends[at])
        blocks.append((size, at[whole], low[whole], (low + many)[whole]))
        # A run whose period is longer than this size has more than twice as many words.
        open_ = (many > 1) & (ends[at] - starts[text[at]] > REPEATS * size)
        slots, at = slots[open_], at[open_]
        if not len(slots):
            return order, blocks
        after = np.where(at + size < ends[at], rank[np.minimum(at + size, n - 1)] + 1, 0)
        pair = rank[at] * (n + 1) + after
        by_pair = np.argsort(pair)
        order[slots], sorted_key = at[by_pair], pair[by_pair]
        size *= 2


def equal_steps(words: np.ndarray, at: np.ndarray, shift: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
    """How many steps (at most ``most``) words stay equal to those ``shift`` further on, going from ``at`` in direction ``way``."""
    done, todo, width = np.zeros(len(at), np.int64), np.arange(len(at)), 16
    while len(todo):
        step = done[todo][:, None] + np.arange(width)
        here = np.clip(at[todo][:, None] + way * step, 0, len(words) - 1)
        there = np.minimum(here + shift[todo][:, None], len(words) - 1)
        same = (words[here] == words[there]) & (step < most[todo][:, None])
        reached = np.where(same.all(axis=1), width, same.argmin(axis=1))
        done[todo] += reached
        todo, width = todo[reached == width], min(2 * width, 1024)
    return done


def periodic_runs(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, by text, start and period.

    ``words`` are hashes of the words of many texts, ``bounds`` where each text begins, and their end.
    """
    if not len(words):
        return np.zeros((0, 4), np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order, blocks = sorted_blocks(words, text, bounds)
    tree, found = WaveletTree(order), []
    for size, at, low, high in blocks:
        own = tree.below(low, high, at)
        later, earlier = np.flatnonzero(own + 1 < high - low), np.flatnonzero(own > 0)
        asked = np.concatenate([later, earlier])
        near = tree.smallest(low[asked], high[asked], np.concatenate([own[later] + 1, own[earlier] - 1])).astype(np.int64)
        first, period = np.minimum(at[asked], near), np.abs(near - at[asked])
        fits = (period <= size) & (period > size // 2)
        # From ``first`` on, ``size`` words equal those one period later; touching stretches are one progression.
        key = np.unique(period[fits] * (len(words) + 1) + first[fits])
        period, first = np.divmod(key, len(words) + 1)
        if not len(key):
            continue
        new = np.concatenate([[True], (period[1:] != period[:-1]) | (first[1:] > first[:-1] + size)])
        last = np.append(np.flatnonzero(new)[1:], len(key)) - 1
        start, stop, period = first[new], first[last] + size, period[new]
        begin, end = bounds[text[start]], bounds[text[start] + 1]
        start = start - equal_steps(words, start - 1, period, start - begin, -1)
        stop = stop + equal_steps(words, stop, period, end - period - stop, 1)
        length = stop - start + period
        runs = np.stack([text[start], start - begin, length, period], axis=1)
        found.append(runs[length >= np.maximum(REPEATS * period, SHORTEST)])
    runs = np.unique(np.concatenate(found), axis=0) if found else np.zeros((0, 4), np.int64)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def collapsed(raw: bytes, runs: np.ndarray) -> str:
    """The words of a text joined by one space, each run cut down to its first period."""
    words = raw.split()
    if len(runs):
        kept = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words).decode("utf-8", "replace")


def _runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        ids = frame["doc_id"].to_numpy()
        for first, raws in slices(frame["text"]):
            words, bounds = word_hashes(raws)
            runs = periodic_runs(words, bounds)
            cuts = np.searchsorted(runs[:, 0], np.arange(len(raws) + 1))
            own = [runs[a:b, 1:] for a, b in zip(cuts[:-1], cuts[1:])]
            listed = [[dict(zip(("start", "length", "period"), run)) for run in found.tolist()] for found in own]
            yield pd.DataFrame({"doc_id": ids[first : first + len(raws)], "runs": listed, "text": [collapsed(r, f) for r, f in zip(raws, own)]})


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, runs and text of every document, its runs cut down to their first period.

    Words are split at ASCII white space.  A run is a longest possible stretch of
    words in which words one period apart are equal; it has at least four periods
    and six words, and its period is the smallest one.  runs has the start (a word
    number from 0), length and period of each, by start and period.  In text, words
    are joined by one space.  Null and empty texts have no runs and an empty text.
    Each row is judged alone, so repeated rows give repeated results.  A text is
    held in memory as a whole, at some 200 bytes a word.  Other columns play no part.
    """
    return docs.select("doc_id", "text").mapInPandas(_runs, "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and hashes of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest period;
    exponent_milli is its length in thousandths of its period.  Without runs these
    columns are null.
    """
    found = collapse_runs(docs)
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("doc_id", "runs", "text", F.array_max(order).alias("longest"), F.array_join(line, "").alias("lines"))
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2(F.col("lines").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
