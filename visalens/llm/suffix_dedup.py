"""Repeated byte strings removed by longest-previous-factor arrays.

Positions of the candidate passages are put in suffix order, compared up to the
wanted length, with equal ones in text order.  The longest factor that also
begins earlier begins at the previous or the next smaller position in that
order.  Where it reaches the wanted length, the position is a later copy, and
the earlier one has one.  Either both go, or only the later copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from visalens.llm.shared_passages import Windows, covered, shared_spans
from visalens.llm.token_hash import BYTE, U, run_hashes

GRAM = 32


def _keys(rank: np.ndarray, reach: int, length: int) -> np.ndarray:
    """One number for every position that orders it by ``length`` bytes, out of its ``rank`` by ``reach`` bytes and those of later ones."""
    bits, keys = len(rank).bit_length(), rank.astype(np.int64)
    for step in range(reach, length, reach):
        step = min(step, length - reach)
        keys <<= bits
        keys[:-step] |= rank[step:] + 1
    return keys


def prefix_ranks(data: np.ndarray, length: int) -> dict[int, np.ndarray]:
    """For growing numbers of bytes the rank of every position in the order of the bytes from it on.

    Equal strings share a rank.  As many ranks as fit into one number, mostly
    three, give the next.  It ends where ``_keys`` reaches ``length`` (at least 8).
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)]).astype(U)
    packed = padded[: len(data)]
    for k in range(1, 8):
        packed = (packed << U(8)) | padded[k : len(data) + k]
    ranks = {n: (packed >> U(64 - 8 * n)).astype(np.uint32) for n in (1, 2, 4)}
    reach, keys, fit = 8, packed, 63 // len(data).bit_length()
    while True:
        ranks[reach] = np.unique(keys, return_inverse=True)[1].astype(np.int32)
        if reach * fit >= length:
            return ranks
        keys = _keys(ranks[reach], reach, reach * fit)
        reach *= fit


def common_prefix(ranks: dict[int, np.ndarray], one: np.ndarray, other: np.ndarray, length: int) -> np.ndarray:
    """How many bytes from each position ``one`` on equal those from ``other`` on, at most ``length``."""
    found = np.zeros(len(one), np.int64)
    last, above = len(ranks[1]) - 1, length + 1
    for reach in sorted(ranks, reverse=True):
        for _ in range((above - 1) // reach):
            found += reach * (ranks[reach][np.minimum(one + found, last)] == ranks[reach][np.minimum(other + found, last)])
        above = reach
    return np.minimum(found, length)


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """For each of the distinct ``values`` the place of the nearest smaller one before it, or -1.

    Blocks of halving size are skipped as long as all their values are greater.
    """
    minima = [values]
    while 1 << len(minima) <= len(values):
        half = 1 << (len(minima) - 1)
        wider = minima[-1].copy()
        wider[half:] = np.minimum(wider[half:], minima[-1][:-half])
        minima.append(wider)
    at = np.arange(len(values)) - 1
    for k in reversed(range(len(minima))):
        skip = (at >= 0) & (minima[k][at] > values)
        at[skip] = np.maximum(at[skip] - (1 << k), -1)
    return at


def previous_factors(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The longest-previous-factor array of ``starts`` (ascending positions with ``length`` bytes each).

    For each the most bytes, up to ``length``, that begin at an earlier one too,
    and which one that is (-1: none).  The longest such factor begins at the
    previous or the next smaller position in suffix order.
    """
    ranks = prefix_ranks(data, length)
    reach = max(ranks)
    order = np.argsort(_keys(ranks[reach], reach, length)[starts], kind="stable").astype(np.int32)
    lengths, sources = np.zeros(len(starts), np.int64), np.full(len(starts), -1)
    for near in (previous_smaller(order), len(order) - 1 - previous_smaller(order[::-1])[::-1]):
        some = np.flatnonzero((near >= 0) & (near < len(order)) & (lengths[order] < length))
        here, there = order[some], order[near[some]]
        common = common_prefix(ranks, starts[here], starts[there], length)
        longer = common > lengths[here]
        lengths[here[longer]], sources[here[longer]] = common[longer], there[longer]
    return lengths, sources


def _true_runs(mask: np.ndarray) -> list[tuple[int, int]]:
    """(first, last) of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return [(a, b - 1) for a, b in zip(edges[::2], edges[1::2])]


def _repeats(length: int, keep_first: bool = False):
    def resolve(frame: pd.DataFrame) -> list[list[tuple[int, int, int | None, int | None]]]:
        """Per distinct segment the windows that occur anywhere else, or with ``keep_first`` anywhere before."""
        frame = frame.reset_index(drop=True)
        anchors, copied = frame["anchor"].to_numpy(), frame["copies"].to_numpy() > 1
        sizes = frame["segment"].str.len().to_numpy()
        windows, ends = sizes - length + 1, np.cumsum(sizes)
        # Equal windows hold their anchor at the same place, so one needs a second anchor: in another
        # segment, or again in the same one.
        data = np.frombuffer(b"".join(frame["segment"]), np.uint8)
        grams = np.zeros(len(data), np.int64)
        grams[: len(data) - GRAM + 1] = run_hashes(BYTE[data], GRAM).view(np.int64)
        within = np.add.reduceat(grams == np.repeat(anchors, sizes), ends - sizes)
        alone = frame["anchor"].map(frame["anchor"].value_counts()).to_numpy() == 1
        # A segment that occurs as a whole more than once needs no search, unless the first copy is to stay.
        todo = (keep_first | ~copied) & (~alone | (within > 1))
        repeated = {}
        if todo.any():
            # In the order of first occurrence, so that earlier here is earlier in the documents.
            beside = frame[np.isin(anchors, anchors[todo])].sort_values(["first_doc", "first_at"])
            places = beside.index.to_numpy()
            data = np.frombuffer(b"".join(beside["segment"]), np.uint8)
            first, count = np.cumsum(sizes[places]) - sizes[places], windows[places]
            starts = np.repeat(first - (np.cumsum(count) - count), count) + np.arange(count.sum())
            lengths, sources = previous_factors(data, starts, length)
            known = lengths == length
            if not keep_first:
                known[sources[known]] = True
            repeated = dict(zip(places.tolist(), np.split(known, np.cumsum(count)[:-1])))
        out = []
        for i, (doc, at) in enumerate(zip(frame["first_doc"].tolist(), frame["first_at"].tolist())):
            known = repeated.get(i, np.zeros(windows[i], bool))
            if copied[i] and not keep_first:
                known = np.ones(windows[i], bool)
            runs = [(a, b, None, None) for a, b in _true_runs(known)]
            if copied[i] and keep_first:
                runs += [(a, b, doc, at) for a, b in _true_runs(~known)]
            out.append(runs)
        return out

    return resolve


def repeated_strings(docs: DataFrame, length: int = 200, keep_first: bool = False) -> DataFrame:
    """(doc_id, spans): runs of UTF-8 bytes covered by ``length`` bytes that occur elsewhere, in any document or the same.

    With ``keep_first`` the first occurrence, by doc_id and place, is no such
    run, only later copies are.  Documents without a run, null and empty texts
    have no row.
    """
    keep = "first" if keep_first else "none"
    return shared_spans(docs, Windows(length, GRAM, False), _repeats(length, keep_first), keep)


def remove_later_copies(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with every string of ``length`` bytes or more kept only where it occurs first.

    A character goes if all its bytes do.  Texts without such a copy, null and
    empty texts stay as they are.
    """

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = []
            for text, spans in zip(frame["text"], frame["spans"]):
                raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
                characters = np.flatnonzero(raw & 0xC0 != 0x80)
                gone = np.logical_and.reduceat(covered(spans, len(raw)), characters)
                texts.append("".join(np.array(list(text), object)[~gone]))
            yield frame[["doc_id"]].assign(_cut=texts)

    spans = repeated_strings(docs, length, keep_first=True)
    changed = docs.select("doc_id", "text").join(spans, "doc_id").mapInPandas(cut, "doc_id long, _cut string")
    joined = docs.join(changed, "doc_id", "left").selectExpr("*", "coalesce(_cut, text) AS _text")
    return joined.drop("text", "_cut").withColumnRenamed("_text", "text").select(*docs.columns)


def _kept_bytes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for doc_id, text, spans in zip(frame["doc_id"], frame["text"], frame["spans"]):
            raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
            gone = covered(spans, len(raw))
            kept = np.frombuffer(raw, np.uint8)[~gone].tobytes() if gone.any() else raw
            runs = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
            rows.append((doc_id, len(raw), len(raw) - len(kept), runs, hashlib.sha256(kept).hexdigest()))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def string_report(docs: DataFrame, length: int = 200) -> DataFrame:
    """Per document n_bytes, n_removed, n_spans (removed runs), and kept_sha256 of the bytes that stay."""
    joined = docs.select("doc_id", "text").join(repeated_strings(docs, length), "doc_id", "left")
    return joined.mapInPandas(_kept_bytes, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
