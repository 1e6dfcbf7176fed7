"""Repeated passages removed with suffix automata of reference shards.

The passages that could repeat are dealt over shards by their anchors.  Each
shard's distinct passages form one suffix automaton; streaming them through it
gives the longest run known at every word and, for runs of ``width`` words, the
smallest document that has it.  Later documents lose those words.

An automaton of the whole corpus, sent to every task, would grow with the
corpus.  A shard's automaton only holds what can match there and has a fixed size.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from visalens.llm.automaton import SuffixAutomaton
from visalens.llm.decontamination import without_spans
from visalens.llm.shared_passages import Windows, covered, shared_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs_of(values: list) -> list[tuple[int, int, object]]:
    """(first, last, value) of each run of equal values."""
    out: list[tuple[int, int, object]] = []
    for at, value in enumerate(values):
        if out and out[-1][2] == value:
            out[-1] = (out[-1][0], at, value)
        else:
            out.append((at, at, value))
    return out


def _first_documents(width: int):
    def resolve(frame: pd.DataFrame) -> list[list[tuple[int, int, int | None, None]]]:
        """Per distinct segment the smallest document that has each of its windows."""
        known, out = frame["anchor"].value_counts(), [[]] * len(frame)
        alone = frame["anchor"].map(known).to_numpy() == 1
        first, copies = frame["first_doc"].to_numpy(), frame["copies"].to_numpy()
        words = [segment.split() for segment in frame["segment"]]
        # Equal windows share their anchor: a segment alone under its anchor meets its own copies only.
        for i in np.flatnonzero(alone & (copies > 1)):
            out[i] = [(0, len(words[i]) - width, int(first[i]), None)]
        several = np.flatnonzero(~alone)
        several = several[np.argsort(first[several], kind="stable")]
        shard = SuffixAutomaton(width)
        for i in several:
            shard.add(words[i])
        oldest: dict[int, int] = {}
        states = {i: [state for _, matched, state in shard.scan(words[i]) if matched == width] for i in several}
        for i in several:
            for state in states[i]:
                oldest.setdefault(state, int(first[i]))
        for i in several:
            runs = runs_of([oldest[state] for state in states[i]])
            out[i] = [(*r, None) for r in runs if copies[i] > 1 or r[2] < first[i]]
        return out

    return resolve


def repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """(doc_id, spans): runs of words covered by ``width`` words that a document with a smaller doc_id has too.

    Words are what stands between ASCII white space.  Documents without such a
    run, null and empty texts have no row.
    """
    return shared_spans(docs, Windows(width, max(1, width // 3 + 1), True), _first_documents(width), "document")


def _kept_words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        rows = []
        for doc_id, text, spans in zip(frame["doc_id"], frame["text"], frame["spans"]):
            words = text.encode("utf-8", "surrogatepass").split() if isinstance(text, str) else []
            gone = covered(spans, len(words))
            kept = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
            rows.append((doc_id, len(words), len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()))
        yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_removed", "kept_sha256"])


def passage_report(docs: DataFrame, width: int = 13) -> DataFrame:
    """Per document n_words, n_removed, and kept_sha256 of the words that stay, joined by spaces."""
    joined = docs.select("doc_id", "text").join(repeated_passages(docs, width), "doc_id", "left")
    return joined.mapInPandas(_kept_words, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def remove_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """``docs`` with every passage of ``width`` words or more kept only in the first document that has it.

    The rest of a text keeps its white space.  Texts without such a passage,
    null and empty texts stay as they are.
    """
    names = docs.columns

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = []
            for text, spans in zip(frame["text"], frame["spans"]):
                gone = covered(spans, max(span["end"] for span in spans))
                edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
                texts.append(without_spans(text, list(zip(edges[::2], edges[1::2])), WORD))
            yield frame[["doc_id"]].assign(_cut=texts)

    spans = repeated_passages(docs, width)
    changed = docs.select("doc_id", "text").join(spans, "doc_id").mapInPandas(cut, "doc_id long, _cut string")
    joined = docs.join(changed, "doc_id", "left").selectExpr("*", "coalesce(_cut, text) AS _text")
    return joined.drop("text", "_cut").withColumnRenamed("_text", "text").select(*names)
