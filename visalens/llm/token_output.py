"""Token ids in a compact, word-aligned binary table.

Ids are packed by Simple-8b: every 64-bit word has a 4-bit selector and holds
between one and sixty ids of equal width.  An id of more than 60 bits is an
escape: a word with selector 0, then the id itself.  Documents are stored in
ascending doc_id order in blocks.  A block row has the documents' ids and token
counts, the number of ids before it in its part, and the packed words, so that
any block is decoded alone and without a loop over its ids.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

U = np.uint64
#: Ids in a word and their width in bits, by selector; selector 0 is the escape.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], np.int64)
WIDTHS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60], np.int64)
BLOCK_IDS = 1 << 18
BLOCKS = "part int, before long, doc_ids array<long>, counts array<int>, words binary"
CACHED_WORDS = 1_000_000
WORDS_IN_LINE = 50


def pack(ids: np.ndarray) -> np.ndarray:
    """The ids as Simple-8b words; each word takes as many ids as fit."""
    n = len(ids)
    if not n:
        return np.zeros(0, U)
    ids = ids.astype(U)
    bits = np.frexp(ids.astype(np.float64))[1].astype(np.uint8)
    selector = np.where(bits > 60, 0, 14).astype(np.uint8)
    widest, reach = {1: np.concatenate([bits, np.full(60, 255, np.uint8)])}, 1
    while reach < 32:
        w = widest[reach]
        widest[2 * reach] = np.maximum(w[:-reach], w[reach:])
        reach *= 2
    for s in range(13, 0, -1):
        count = int(COUNTS[s])
        half = 1 << (count.bit_length() - 1)
        w = widest[half]
        fits = np.maximum(w[:n], w[count - half : count - half + n]) <= np.uint8(WIDTHS[s])
        np.copyto(selector, np.uint8(s), where=fits)
    steps, starts, at = COUNTS.astype(np.uint8)[selector].tobytes(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts)
    chosen = selector[starts]
    places = np.cumsum(1 + (chosen == 0)) - 1 - (chosen == 0)
    out = np.zeros(len(starts) + int((chosen == 0).sum()), U)
    for s in np.unique(chosen):
        first, place = starts[chosen == s], places[chosen == s]
        if s == 0:
            out[place + 1] = ids[first]
            continue
        word = np.full(len(first), U(s) << U(60), U)
        for k in range(COUNTS[s]):
            word |= ids[first + k] << U(k * WIDTHS[s])
        out[place] = word
    return out


def unpack(words: np.ndarray) -> np.ndarray:
    """The ids of ``pack``, all words of one selector at a time."""
    selector = (words >> U(60)).astype(np.int64)
    if (selector == 0).any():  # what follows an escape is no word of its own, even where it looks like one
        after, at = np.zeros(len(words), bool), 0
        zeros = np.flatnonzero(selector == 0)
        for at in zeros:
            if not after[at]:
                after[at + 1] = True
        raw = words[np.flatnonzero(after)]
        words, selector = words[~after], selector[~after]
    ends = np.cumsum(COUNTS[selector])
    out = np.zeros(int(ends[-1]) if len(ends) else 0, U)
    for s in np.unique(selector):
        chosen = selector == s
        first = (ends - COUNTS[selector])[chosen]
        if s == 0:
            out[first] = raw
            continue
        packed, mask = words[chosen], U((1 << int(WIDTHS[s])) - 1)
        for k in range(COUNTS[s]):
            out[first + k] = (packed >> U(k * WIDTHS[s])) & mask
    return out


#: Where this pre-tokenizer always parts a text: before a space with a character behind it that is no white space.
CUT = re.compile(r" (?=\S)")
RUN = re.compile(r" \s")


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer file, each distinct word once.

    The ids of a text are those of its pieces cut at ``CUT``.  Pieces keep runs of
    white space whole, whatever characters these mix.  Texts with the text of a
    special token are encoded whole.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        size = self.tokenizer.get_vocab_size()
        self.begins = np.array([(self.tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(size)])
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}

    def learn(self, words: Sequence[str]) -> None:
        """Encodes new pieces, each with the space before it.

        Those without a space inside are encoded many in a line, where a token that
        begins with a space begins the next piece.  The library takes longer for a
        word in short lines, and also in very long ones.
        """
        plain = [w for w in words if " " not in w]
        for a in range(0, len(plain), 5000):
            some = plain[a : a + 5000]
            lines = [" " + " ".join(some[b : b + WORDS_IN_LINE]) for b in range(0, len(some), WORDS_IN_LINE)]
            encoded = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
            ids = np.fromiter(chain.from_iterable([line.ids for line in encoded]), np.uint32)
            edges, raw = [*(4 * np.flatnonzero(self.begins[ids])).tolist(), 4 * len(ids)], ids.tobytes()
            for word, first, end in zip(some, edges[:-1], edges[1:], strict=True):
                self.known[word] = raw[first:end]
        for word in words:
            if " " in word:
                self.known[word] = self.whole(" " + word)

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def pieces(self, text: str | None) -> list[str] | None:
        """The pieces of a text; None if it must be encoded whole."""
        if not text or any(s in text for s in self.special):
            return None
        # Splitting at every space is quicker, and the same where no space is followed by white space or the end.
        return CUT.split(text) if text[-1] == " " or RUN.search(text) else text.split(" ")

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """uint32 ids of each text; null is empty."""
        split = [self.pieces(t) for t in texts]
        wanted = set().union(*[words[1:] for words in split if words])
        if len(self.known) + len(wanted) > CACHED_WORDS // 2:  # words that come again are taken over
            self.known, self.before = {}, self.known
        new = wanted.difference(self.known)
        self.known |= {w: self.before[w] for w in new if w in self.before}
        self.learn(list(new.difference(self.known)))
        for text, words in zip(texts, split):
            if words:
                found = self.whole(words[0]) + b"".join(map(self.known.__getitem__, words[1:]))
            else:
                found = self.whole(text) if text else b""
            yield np.frombuffer(found, np.uint32)


@cache
def encoder_of(path: str) -> WordEncoder:
    """The encoder of a Python worker, which keeps its words from task to task."""
    return WordEncoder(path)


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None) -> None:
    """Writes the token ids of every text to ``path``, documents in ascending doc_id order.

    ``end_id`` is appended to each document.  Null texts are empty ones.
    """

    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, before, part = encoder_of(tokenizer_file), 0, None
        for frame in frames:
            part = int(frame["part"].iloc[0]) if len(frame) else part
            texts = frame["text"].tolist()
            held, ids, size = [], [], 0
            for at in range(0, len(texts), 256):
                encoded = encoder.encode(texts[at : at + 256])
                for doc_id, found in zip(frame["doc_id"].iloc[at : at + 256].tolist(), encoded):
                    ids.append(found if end_id is None else np.append(found, np.uint32(end_id)))
                    held.append(doc_id)
                    size += len(ids[-1])
                    if size >= BLOCK_IDS or len(held) == len(texts):
                        yield _block(part, before, held, ids)
                        before += size
                        held, ids, size = [], [], 0
            if held:
                yield _block(part, before, held, ids)
                before += size

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").withColumn("part", F.spark_partition_id())
    ordered.sortWithinPartitions("doc_id").mapInPandas(blocks, BLOCKS).write.parquet(path)


def _block(part: int | None, before: int, doc_ids: list[int], ids: list[np.ndarray]) -> pd.DataFrame:
    packed = pack(np.concatenate(ids)).astype("<u8").tobytes()
    return pd.DataFrame({"part": [part], "before": [before], "doc_ids": [doc_ids], "counts": [[len(x) for x in ids]], "words": [packed]})


def read_token_ids(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens, ids_crc32 and the ids themselves.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, before, doc_ids, counts, words in frame.itertuples(index=False):
                ids = unpack(np.frombuffer(words, "<u8")).astype("<u4")
                ends = np.cumsum(counts)
                own = np.split(ids, ends[:-1])
                out = {
                    "doc_id": doc_ids, "part": part, "start": before + ends - counts, "n_tokens": counts,
                    "ids_crc32": [zlib.crc32(x.tobytes()) for x in own],
                }
                yield pd.DataFrame(out | ({"ids": [x.astype(np.int64) for x in own]} if with_ids else {}))

    stored = spark.read.schema(BLOCKS).parquet(path)
    columns = "doc_id long, part int, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    # One row for each part: its offset is the number of ids in the parts before it.
    sizes = stored.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    found = stored.mapInPandas(documents, columns).join(F.broadcast(offsets), "part")
    return found.withColumn("start", F.col("start") + F.col("offset")).drop("part", "offset")
