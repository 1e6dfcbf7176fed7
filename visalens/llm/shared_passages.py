"""Passages that several texts share, found without comparing texts to each other.

A window is ``width`` consecutive tokens (words or bytes).  Its anchor is the
smallest hash among the shorter runs of ``gram`` tokens inside it, so equal
windows have equal anchors wherever they stand, and neighbouring windows mostly
share theirs.  A segment is a run of windows with one anchor.

1. Only anchors travel: one row per document and anchor, far fewer than tokens.
2. Documents cut out the segments whose anchor occurs more than once.
3. Equal segments are merged, and each group of anchors is resolved with the
   caller's index (a suffix automaton, a suffix array), which sees every
   distinct segment once.  All windows that could be equal meet there.
4. The verdict goes back to each occurrence and becomes spans per document.

A frequent passage is one merged segment in step 3, whatever its copies.  A short
frequent line in ever new surroundings is not: its anchor has as many distinct
segments as documents.  Such an anchor's windows are counted one by one instead,
by a hash of the whole window, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visalens.llm.storage import written
from visalens.llm.token_hash import BASE, BYTE, U, mix, run_hashes, slices, word_hashes

RUNS = "array<struct<first:int,last:int,origin:bigint,after:int>>"


@dataclass(frozen=True)
class Windows:
    """What a window is: ``width`` words or bytes, anchored by runs of ``gram`` of them."""

    width: int
    gram: int
    words: bool

    def tokens(self, raws: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if self.words:
            return word_hashes(raws)
        return BYTE[np.frombuffer(b"".join(raws), np.uint8)], np.cumsum([0] + [len(r) for r in raws])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def segments(raws: Sequence[bytes], windows: Windows) -> pd.DataFrame:
    """text (its number in ``raws``), anchor, first (window, counted within the text) and windows of every segment."""
    tokens, bounds = windows.tokens(raws)
    names = ["text", "anchor", "first", "windows"]
    if len(tokens) < windows.width:
        return pd.DataFrame({n: np.zeros(0, np.int64) for n in names})
    anchors = sliding_minimum(run_hashes(tokens, windows.gram), windows.width - windows.gram + 1)
    text = np.repeat(np.arange(len(raws)), np.diff(bounds))[: len(anchors)]
    inside = np.arange(len(anchors)) + windows.width <= bounds[text + 1]
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    starts = np.flatnonzero(new)
    sizes = np.diff(starts, append=len(anchors))
    sizes, starts = sizes[inside[starts]], starts[inside[starts]]
    return pd.DataFrame(
        {"text": text[starts], "anchor": anchors[starts].view(np.int64), "first": starts - bounds[text[starts]], "windows": sizes}
    )


def holds_anchor_twice(raws: Sequence[bytes], windows: Windows, found: pd.DataFrame) -> np.ndarray:
    """Whether a segment has its anchor at two places, without which no window repeats inside it."""
    if found.empty:
        return np.zeros(0, bool)
    tokens, bounds = windows.tokens(raws)
    inside = np.lib.stride_tricks.sliding_window_view(run_hashes(tokens, windows.gram), windows.width - windows.gram + 1)
    first = (bounds[found["text"]] + found["first"]).to_numpy()
    last = first + found["windows"].to_numpy() - 1
    anchor = found["anchor"].to_numpy().view(U)[:, None]
    leftmost = first + np.argmax(inside[first] == anchor, axis=1)
    rightmost = last + inside.shape[1] - 1 - np.argmax(inside[last, ::-1] == anchor, axis=1)
    return leftmost != rightmost


def _anchors(windows: Windows, across: bool):
    def anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids = frame["doc_id"].to_numpy()
            for first, raws in slices(frame["text"]):
                found = segments(raws, windows)
                repeated = found.duplicated(["text", "anchor"], keep=False)
                if not across:
                    repeated |= holds_anchor_twice(raws, windows, found)
                found = found.assign(repeated=repeated & (not across)).sort_values("repeated", ascending=False).drop_duplicates(["text", "anchor"])
                doc_id = ids[first + found["text"].to_numpy()]
                # Texts at hand that share an anchor need no further search.  One of them tells the other tasks.
                later = found.duplicated("anchor").to_numpy()
                often = found["repeated"] | found["anchor"].isin(found["anchor"][later])
                yield pd.DataFrame({"doc_id": doc_id, "anchor": found["anchor"], "repeated": often, "apart": np.where(later, doc_id, 0)})

    return anchors


def parts_at_anchors(raws: Sequence[bytes], windows: Windows, found: pd.DataFrame) -> pd.DataFrame:
    """``found`` with its long segments parted where their anchor stands, ``width`` windows or more apart.

    Only a line that is repeated again and again makes a long segment.  Its parts
    begin alike and are mostly equal, so they merge, whatever stands around the line.
    """
    long, parts = found["windows"] > windows.width, []
    for text, some in found[long].groupby("text"):
        hashes = run_hashes(windows.tokens([raws[text]])[0], windows.gram).view(np.int64)
        for anchor, first, count in zip(some["anchor"], some["first"], some["windows"]):
            start, end = first, first + count
            for at in (first + np.flatnonzero(hashes[first:end] == anchor)).tolist():
                if at - start >= windows.width or start == first < at:
                    parts.append((text, anchor, start, at - start))
                    start = at
            parts.append((text, anchor, start, end - start))
    return pd.concat([found[~long], pd.DataFrame(parts, columns=found.columns)], ignore_index=True) if parts else found


def _cut(windows: Windows):
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, wanted = frame["doc_id"].to_numpy(), frame["anchors"].to_numpy()
            for at, raws in slices(frame["text"]):
                found = segments(raws, windows)
                # (text, anchor) pairs that were asked for, compared as one number each
                salt, lists = mix(np.arange(1, len(raws) + 1, dtype=U)), wanted[at : at + len(raws)]
                asked = np.concatenate(lists).astype(np.int64).view(U) ^ np.repeat(salt, [len(x) for x in lists])
                found = found[np.isin(found["anchor"].to_numpy().view(U) ^ salt[found["text"]], asked)]
                found = parts_at_anchors(raws, windows, found)
                split = {i: raws[i].split() if windows.words else raws[i] for i in found["text"].unique()}
                pieces = [split[t][a : a + n + windows.width - 1] for t, a, n in zip(found["text"], found["first"], found["windows"])]
                yield pd.DataFrame(
                    {
                        "doc_id": ids[at + found["text"].to_numpy()],
                        "anchor": found["anchor"],
                        "first": found["first"],
                        "segment": [b" ".join(p) for p in pieces] if windows.words else pieces,
                    }
                )

    return cut


def _whole_anchors(frames: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Frames of a partition sorted by anchor, of about ``size`` bytes of segments, that never part an anchor's rows."""
    rest, held = [], 0
    for frame in frames:
        rest.append(frame)
        held += int(frame["segment"].str.len().sum())
        if held < size:
            continue
        frame = pd.concat(rest, ignore_index=True)
        anchor = frame["anchor"].to_numpy()
        last = int(np.searchsorted(anchor, anchor[-1]))
        if last:
            yield frame.iloc[:last]
            frame = frame.iloc[last:]
        rest, held = [frame], int(frame["segment"].str.len().sum())
    if rest and len(frame := pd.concat(rest, ignore_index=True)):
        yield frame


def _single_windows(windows: Windows):
    def single(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Every window of each segment, known by two hashes of all its tokens."""
        for whole in frames:
            for frame in (whole.iloc[k : k + 1000] for k in range(0, len(whole), 1000)):
                tokens, bounds = windows.tokens(frame["segment"].tolist())
                count = np.diff(bounds) - windows.width + 1
                row = np.repeat(np.arange(len(frame)), count)
                at = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                hashes = [run_hashes(t, windows.width)[bounds[row] + at].view(np.int64) for t in (tokens, mix(tokens ^ BASE))]
                rows = frame[["anchor", "key", "first_doc", "first_at", "copies"]].iloc[row]
                yield rows.assign(at=at.astype(np.int32), window=hashes[0], check=hashes[1])

    return single


def _joined_windows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Neighbouring windows whose first occurrences are neighbours too, as one run."""
    for frame in frames:
        runs = []
        for found in frame["found"]:
            out: list[dict] = []
            for w in found:
                after = None if w["place"] is None else w["place"] - w["at"]
                if out and out[-1]["last"] == w["at"] - 1 and (out[-1]["origin"], out[-1]["after"]) == (w["origin"], after):
                    out[-1]["last"] = w["at"]
                else:
                    out.append({"first": w["at"], "last": w["at"], "origin": w["origin"], "after": after})
            runs.append(out)
        yield frame[["anchor", "key"]].assign(runs=pd.Series(runs, frame.index, object))


def _frequent_runs(segments: DataFrame, windows: Windows, keep: str) -> DataFrame:
    """(anchor, key, runs) as from an index, for segments of anchors that have too many for one."""
    columns = "anchor long, key long, first_doc long, first_at int, copies long, at int, window long, check long"
    single = segments.mapInPandas(_single_windows(windows), columns)
    source = {
        "none": F.struct(F.lit(None).cast("long").alias("origin"), F.lit(None).cast("int").alias("place")),
        "document": F.struct(F.min("first_doc").alias("origin"), F.lit(None).cast("int").alias("place")),
        "first": F.min(F.struct(F.col("first_doc").alias("origin"), (F.col("first_at") + F.col("at")).alias("place"))),
    }[keep]
    repeated = single.groupBy("window", "check").agg(source.alias("source"), F.sum("copies").alias("all")).filter("all > 1").drop("all")
    found = single.select("anchor", "key", "at", "window", "check").join(repeated, ["window", "check"])
    found = found.groupBy("anchor", "key").agg(F.sort_array(F.collect_list(F.struct("at", "source.origin", "source.place"))).alias("found"))
    return found.mapInPandas(_joined_windows, f"anchor long, key long, runs {RUNS}")


def shared_spans(
    docs: DataFrame,
    windows: Windows,
    resolve: Callable[[pd.DataFrame], list[list[tuple[int, int, int | None, int | None]]]],
    keep: str,
    batch_bytes: int = 1 << 20,
    most: int = 1024,
) -> DataFrame:
    """(doc_id, spans) of the documents with windows to remove; spans holds first token and end of each run of windows.

    ``keep`` says which occurrences of a shared window stay: "none", all in the
    first "document" that has it (repeats inside one document do not matter
    then), or only the "first" one.

    ``resolve`` gets distinct segments (anchor, segment, copies, and first_doc and
    first_at, the document and token where it first begins) and gives, for each,
    runs of windows (first, last, origin, after).  A run counts in the documents
    after ``origin``, and in that document where the segment begins after token
    ``after``, if that is not null; with a null ``origin`` it counts everywhere.
    Anchors with more than ``most`` distinct segments are resolved window by window.
    """
    across = keep == "document"
    texts = docs.select("doc_id", "text")
    by_anchor = Window.partitionBy("anchor", "apart").orderBy("doc_id")
    near = F.lag("doc_id").over(by_anchor).isNotNull() | F.lead("doc_id").over(by_anchor).isNotNull()
    met = texts.mapInPandas(_anchors(windows, across), "doc_id long, anchor long, repeated boolean, apart long")
    met = met.withColumn("shared", near | F.col("repeated")).filter("shared")
    asked = met.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))

    found = texts.join(asked, "doc_id").mapInPandas(_cut(windows), "doc_id long, anchor long, first int, segment binary")
    found = written(found.withColumn("key", F.xxhash64("segment")), "segments")
    distinct = found.groupBy("anchor", "key").agg(
        F.first("segment").alias("segment"), F.min(F.struct("doc_id", "first")).alias("source"), F.count("*").alias("copies")
    )
    distinct = distinct.select("anchor", "key", "segment", "copies", F.col("source.doc_id").alias("first_doc"), F.col("source.first").alias("first_at"))

    # Counted by anchor first, so that only the few frequent ones have their segments told apart.  Both lists
    # are written, so that Spark knows their size and sends them to every task only if they are small.
    common = written(found.groupBy("anchor").count().filter(F.col("count") > most).select("anchor"), "anchors")
    frequent = found.join(common, "anchor").select("anchor", "key").distinct()
    frequent = written(frequent.groupBy("anchor").count().filter(F.col("count") > most).select("anchor"), "anchors")
    some_frequent = not frequent.isEmpty()
    gathered = distinct.join(frequent, "anchor", "left_anti") if some_frequent else distinct

    def verdict(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _whole_anchors(frames, batch_bytes):
            runs = resolve(frame)
            some = [bool(r) for r in runs]
            yield pd.DataFrame({"anchor": frame["anchor"][some], "key": frame["key"][some], "runs": pd.Series([r for r in runs if r], frame.index[some], object)})

    runs = gathered.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(verdict, f"anchor long, key long, runs {RUNS}")
    if some_frequent:
        runs = runs.unionByName(_frequent_runs(distinct.join(frequent, "anchor", "left_semi"), windows, keep))
    later = lambda r: (r.origin == F.col("doc_id")) & (r.after < F.col("first"))
    removed = F.filter("runs", lambda r: r.origin.isNull() | (r.origin < F.col("doc_id")) | later(r))
    span = F.transform(removed, lambda r: F.struct((F.col("first") + r.first).alias("first"), (F.col("first") + r.last + windows.width).alias("end")))
    spans = found.select("doc_id", "anchor", "key", "first").join(runs, ["anchor", "key"]).select("doc_id", span.alias("spans"))
    spans = spans.filter(F.size("spans") > 0).groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    return written(spans, "spans")


def covered(spans, size: int) -> np.ndarray:
    """Which of ``size`` tokens lie in one of the spans."""
    change = np.zeros(size + 1, np.int32)
    for span in spans if spans is not None else ():
        change[span["first"]] += 1
        change[span["end"]] -= 1
    return np.cumsum(change)[:size] > 0
