"""SentencePiece encoding and decoding as joins.

A text is cut into words; equal words are encoded once, whatever their number.
For each distinct word the lattice of its segmentations is a table: its
substrings of bounded length are exploded and joined to the piece table, the
matching edges are grouped by word, and a fold over the edges keeps the best
path to every position (Viterbi).  Characters outside the vocabulary become their
UTF-8 bytes, so decoding gives back the exact text.

The best path is the one with the largest sum of piece scores.  For vocabularies
that were trained by merging pairs, this can cut a word differently from the merge
order; the ids decode to the same text either way.

Words are counted by the stretches between spaces that hold them.  Encodings of the
words of frequent stretches go to every task; FREQUENT and LONGEST bound their number.
Any other word is encoded by the task that meets it, along the same lattice: it
occurs so seldom that this costs less than carrying its ids to the texts.  Texts
therefore stay where they are read, and only counts are shuffled.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visalens.llm.storage import written
from visalens.llm.token_hash import BASE, U, powers

#: A stretch is frequent if it makes up one in FREQUENT of all stretches or more, so there are at most FREQUENT such ones.
FREQUENT = 1_000_000
#: Words: a marked or unmarked run of ASCII letters and non-ASCII characters, a run of others, or a line
#: feed; ▁ stands for a space.  Longer runs are cut after 48 characters.
WORD = re.compile(r"▁?[^\x00-\x40\x5B-\x60\x7B-\x7F▁]{1,48}|▁?[\x00-\x09\x0B-\x40\x5B-\x60\x7B-\x7F]{1,48}|▁|\n")
BYTE_SCORE = -1e6
WORDS_IN_TASK = 10_000
#: Texts that a task works on at once.
TEXTS_AT_ONCE = 500
#: Characters of a stretch between spaces that is counted; the task that meets a longer one encodes its words.
LONGEST = 48
#: Seldom words whose ids a task keeps for its next texts.
KNOWN = 100_000


def piece_table(spark: SparkSession, model_file: str | None = None) -> DataFrame:
    """piece, id and score of a SentencePiece model file, some ten thousand rows.

    The default is piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    plain = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    rows = pd.DataFrame({"piece": [model.id_to_piece(i) for i in plain], "id": plain, "score": [float(model.get_score(i)) for i in plain]})
    return spark.createDataFrame(rows, "piece string, id int, score double")


def byte_ids(model_file: str | None = None) -> list[int]:
    """Ids of the 256 byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]


def words_of(text: str | None) -> list[str]:
    """The words of a text in order; joined they are the text with ▁ for spaces and one before it.

    A ▁ in the text itself is indistinguishable from a space, as in the vocabulary.
    """
    return WORD.findall("▁" + text.replace(" ", "▁")) if text else []


def stretches_of(text: str | None) -> list[str]:
    """What stands between the spaces of a text.  No word goes beyond one, so equal stretches have equal words."""
    return text.replace("▁", " ").split(" ") if text else []


def _stretch_counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for a in range(0, len(frame), TEXTS_AT_ONCE):
            found: Counter[str] = Counter()
            for text in frame["text"].iloc[a : a + TEXTS_AT_ONCE]:
                found.update(stretches_of(text))
            yield pd.DataFrame({"stretch": list(found), "n": list(found.values())})


def _words(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        yield pd.DataFrame({"word": list(set(WORD.findall("".join("▁" + s for s in frame["stretch"]))))}, dtype=object)


def encode_words(distinct: DataFrame, pieces: DataFrame, bytes_of: list[int]) -> DataFrame:
    """(word, ids) of a table of distinct words."""
    longest = pieces.agg(F.max(F.length("piece"))).first()[0]
    size = F.length("word")
    first = distinct.select("word", F.explode(F.sequence(F.lit(0), size - 1)).alias("first"))
    ends = F.sequence(F.col("first") + 1, F.least(size, F.col("first") + longest))
    spans = first.select("word", "first", F.explode(ends).alias("end"))
    spans = spans.withColumn("piece", F.substring("word", F.col("first") + 1, F.col("end") - F.col("first")))
    table = F.array(*map(F.lit, bytes_of))
    hexed = F.hex(F.encode("piece", "UTF-8"))
    fallback = F.transform(
        F.sequence(F.lit(1), F.length(hexed) - 1, F.lit(2)), lambda k: F.get(table, F.conv(F.substring(hexed, k, F.lit(2)), 16, 10).cast("int"))
    )
    edges = spans.join(F.broadcast(pieces), "piece", "left").filter("id IS NOT NULL OR end = first + 1")
    edge = F.struct("end", "first", F.coalesce("score", F.lit(BYTE_SCORE)).alias("score"), F.when(F.col("id").isNotNull(), F.array("id")).otherwise(fallback).alias("ids"))
    lattice = edges.groupBy("word").agg(F.array_sort(F.collect_list(edge)).alias("edges"))

    def best(paths: Column, e: Column) -> Column:
        """``paths`` has the best path to every position up to the edge's end; edges come by ascending end."""
        before = F.get(paths, e["first"])
        path = F.struct((before["score"] + e["score"]).alias("score"), F.concat(before["ids"], e["ids"]).alias("ids"))
        extended = F.concat(F.slice(paths, 1, e["end"]), F.array(path))
        return F.when((F.size(paths) == e["end"]) | (path["score"] > F.get(paths, e["end"])["score"]), extended).otherwise(paths)

    start = F.array(F.struct(F.lit(0.0).alias("score"), F.array().cast("array<int>").alias("ids")))
    return lattice.select("word", F.aggregate("edges", start, best, lambda paths: F.element_at(paths, -1)["ids"]).alias("ids"))


class PieceIndex:
    """Pieces by a hash of their characters, to follow the lattices of many words at once inside a task."""

    def __init__(self, pieces: Sequence[str], ids: Sequence[int], scores: Sequence[float], bytes_of: list[int]) -> None:
        self.longest, self.bytes_of = max(map(len, pieces)), bytes_of
        self.powers = powers(BASE, self.longest + 1)[1:]
        codes = np.array(pieces).view(np.uint32).reshape(len(pieces), -1).astype(U) + U(1)
        sizes = np.array([len(p) for p in pieces])
        hashes = np.zeros(len(pieces), U)
        for k in range(self.longest):
            long = np.flatnonzero(sizes > k)
            hashes[long] += codes[long, sizes[long] - 1 - k] * self.powers[k]
        order = np.argsort(hashes)
        self.hashes, self.ids, self.scores = hashes[order], np.array(ids, np.int32)[order], np.array(scores, float)[order]
        # Hashes with equal first 20 bits stand together: where they begin, and how many there are at most.
        group = (self.hashes >> U(44)).astype(np.int64)
        sizes = np.bincount(group, minlength=1 << 20)
        self.present, self.begin, self.most = sizes > 0, (np.cumsum(sizes) - sizes).astype(np.int32), int(sizes.max())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and the places of these."""
        group = (hashes >> U(44)).view(np.int64)
        rows = np.flatnonzero(self.present[group])
        wanted, at = hashes[rows], self.begin[group[rows]]
        for _ in range(self.most - 1):
            at = np.minimum(at + (self.hashes[at] < wanted), len(self.hashes) - 1)
        same = self.hashes[at] == wanted
        return rows[same], at[same]

    def best_paths(self, words: Sequence[str]) -> dict[str, bytes]:
        """int32 ids of each word, as ``encode_words`` finds them."""
        if not words:
            return {}
        words = sorted(words, key=len, reverse=True)
        sizes = np.array([len(w) for w in words])
        codes = np.ascontiguousarray(np.array(words).view(np.uint32).reshape(len(words), -1).T).astype(U) + U(1)
        scores = np.zeros((sizes[0] + 1, len(words)))
        first, piece = np.zeros(scores.shape, np.int8), np.full(scores.shape, -1, np.int32)
        for end in range(1, sizes[0] + 1):
            n = int(np.searchsorted(-sizes, -end, side="right"))  # words that reach this end
            best, hashes = scores[end - 1, :n] + BYTE_SCORE, np.zeros(n, U)
            first[end] = end - 1
            for start in range(end - 1, max(0, end - self.longest) - 1, -1):
                hashes += codes[start, :n] * self.powers[end - 1 - start]
                rows, at = self.find(hashes)
                score = scores[start, rows] + self.scores[at]
                better = (score >= best[rows]) | (start == end - 1)
                rows, at = rows[better], at[better]
                best[rows], first[end, rows], piece[end, rows] = score[better], start, self.ids[at]
            scores[end, :n] = best
        passed, at, rows = np.zeros(scores.shape, bool), sizes, np.arange(len(words))
        while len(rows):
            passed[at, rows] = True
            at = first[at, rows]
            rows, at = rows[at > 0], at[at > 0]
        ids, ends = piece.T[passed.T], np.cumsum(passed.sum(axis=0)) * 4
        raw, found = ids.tobytes(), {}
        for word, a, b in zip(words, [0, *ends.tolist()], ends.tolist()):
            found[word] = raw[a:b]
        for i in np.flatnonzero((passed & (piece < 0)).any(axis=0)).tolist():  # characters outside the vocabulary
            word, path = words[i], []
            for end in np.flatnonzero(passed[:, i]).tolist():
                path += [piece[end, i]] if piece[end, i] >= 0 else [self.bytes_of[b] for b in word[end - 1].encode()]
            found[word] = np.array(path, np.int32).tobytes()
        return found


def encode(docs: DataFrame, model_file: str | None = None, frequent_share: int = FREQUENT) -> DataFrame:
    """doc_id, ids (the piece ids of the whole text) and text_crc32 of every document.

    Null and empty texts have no ids.  text_crc32 lets a reader prove that the ids decode to the text.
    Encodings of the words in stretches between spaces that make up one in ``frequent_share`` of all or more go to every task.
    """
    context = docs.sparkSession.sparkContext
    pieces, bytes_of = piece_table(docs.sparkSession, model_file), byte_ids(model_file)
    counts = docs.select("text").mapInPandas(_stretch_counts, "stretch string, n long").filter(F.length("stretch") <= LONGEST)
    counts = written(counts.groupBy("stretch").agg(F.sum("n").alias("count")), "stretches")
    total = counts.agg(F.sum("count")).first()[0] or 0
    found = counts.filter(F.col("count") * frequent_share >= total).select("stretch")
    found = written(found.mapInPandas(_words, "word string").distinct(), "words")
    # Every word becomes dozens of edges, so tasks get a bounded number of words instead of bytes.
    encoded = encode_words(found.repartition(1 + found.count() // WORDS_IN_TASK, "word"), pieces, bytes_of)
    frequent = context.broadcast({row["word"]: np.array(row["ids"], np.int32).tobytes() for row in encoded.collect()})
    plain = pieces.toPandas()
    index = context.broadcast(PieceIndex(plain["piece"].tolist(), plain["id"], plain["score"], bytes_of))

    def look_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common = frequent.value
        known = dict(common)
        for frame in frames:
            for a in range(0, len(frame), TEXTS_AT_ONCE):
                some = frame.iloc[a : a + TEXTS_AT_ONCE]
                texts = [t or "" for t in some["text"]]
                split = [words_of(t) for t in texts]
                if len(known) > len(common) + KNOWN:
                    known = dict(common)
                known |= index.value.best_paths(list(set().union(*split).difference(known)))
                ids = [np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32) for words in split]
                yield pd.DataFrame({"doc_id": some["doc_id"].to_numpy(), "ids": ids, "text_crc32": [zlib.crc32(t.encode()) for t in texts]})

    return docs.select("doc_id", "text").mapInPandas(look_up, "doc_id long, ids array<int>, text_crc32 long")


def decode(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """The rows of ``encode`` with the text that the ids stand for."""
    from sentencepiece import SentencePieceProcessor

    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.get_piece_size())]
    for value, i in enumerate(byte_ids(model_file)):
        pieces[i] = bytes([value])
    sizes = np.array([len(p) for p in pieces])
    table = encoded.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes) - sizes, sizes))

    def joined(ids: np.ndarray) -> str:
        """All bytes of the pieces at once, each from its place in the table."""
        letters, begin, sizes = table.value
        size = sizes[ids]
        shift = begin[ids] - (np.cumsum(size) - size)
        return letters[np.arange(size.sum()) + np.repeat(shift, size)].tobytes().decode("utf-8", "replace")[1:]

    @F.pandas_udf("string")
    def text(ids: pd.Series) -> pd.Series:
        return pd.Series([joined(i) if len(i) else "" for i in ids], dtype=object)

    return encoded.withColumn("text", text("ids"))
