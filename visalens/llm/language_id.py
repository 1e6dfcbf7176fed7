"""Language identification with segmentation-marginalised unigrams.

A word can be cut into vocabulary pieces in many ways.  Each language has a
probability for every piece of a fixed public vocabulary; a forward pass over
the word sums the probabilities of all its segmentations, and a text is scored by
the product over its words.  Piece probabilities are fitted by expectation
maximisation on words of labelled texts.

Words repeat, so each task scores a distinct word once, many words of one length
together.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visalens.llm.token_hash import U, mix

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_PIECE = 8
PART = 24  # letters of a longer run that are scored together
CACHED_WORDS = 1_000_000
BASE = U(0x9E3779B97F4A7C15)


def vocabulary(model_file: str | None = None) -> list[str]:
    """Lower-case letter pieces of a SentencePiece model file; ``▁`` begins a word.

    The default is piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = {pieces.id_to_piece(i) for i in range(pieces.get_piece_size())}
    return sorted(p for p in found if len(p) <= LONGEST_PIECE and (p == "▁" or p.removeprefix("▁").isalpha()) and p == p.lower())


def codes(words: Sequence[str]) -> np.ndarray:
    """Words of one length as rows of hashed characters."""
    return mix(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(U) + U(1))


class PieceModel:
    """``chance`` (pieces + 1, languages); the last row is for a character outside the vocabulary."""

    def __init__(self, pieces: Sequence[str], languages: Sequence[str]) -> None:
        self.languages = list(languages)
        hashes = np.zeros(len(pieces), U)
        for rows in _by_length(pieces).values():
            for letter in codes([pieces[i] for i in rows]).T:
                hashes[rows] = hashes[rows] * BASE + letter
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.maybe = np.zeros(1 << 20, bool)  # most strings are no piece; this table tells at once
        self.maybe[hashes >> U(44)] = True
        self.chance = np.full((len(pieces) + 1, len(self.languages)), 1 / (len(pieces) + 1))

    def edges(self, words: Sequence[str]) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """(first, end, rows, pieces): which of the words, all of one length, have which piece there; by ascending end."""
        letters, unknown, out = codes(words), len(self.order), []
        for first in range(letters.shape[1]):
            run = np.zeros(len(words), U)
            for end in range(first + 1, min(first + LONGEST_PIECE, letters.shape[1]) + 1):
                run = run * BASE + letters[:, end - 1]
                rows = np.flatnonzero(self.maybe[run >> U(44)])
                at = np.minimum(np.searchsorted(self.hashes, run[rows]), unknown - 1)
                found = self.hashes[at] == run[rows]
                rows, pieces = rows[found], self.order[at[found]]
                if end == first + 1 and len(rows) < len(words):
                    single = np.full(len(words), unknown)
                    single[rows] = pieces
                    rows, pieces = np.arange(len(words)), single
                if len(rows):
                    out.append((first, end, rows, pieces))
        return sorted(out, key=lambda e: e[1])

    def forward(self, edges: list, size: int, words: int) -> np.ndarray:
        """Summed probability of all segmentations of each prefix: (size + 1, words, languages)."""
        total = np.zeros((size + 1, words, self.chance.shape[1]))
        total[0] = 1
        for first, end, rows, pieces in edges:
            total[end][rows] += total[first][rows] * self.chance[pieces]
        return total

    def log_chances(self, words: Sequence[str]) -> np.ndarray:
        """(words, languages): log probability of each word, all segmentations summed."""
        out = np.zeros((len(words), len(self.languages)))
        for size, rows in _by_length(words).items():
            for a in range(0, len(rows), 2000):
                some = rows[a : a + 2000]
                total = self.forward(self.edges([words[i] for i in some]), size, len(some))
                out[some] = np.log(np.maximum(total[size], 1e-300))
        return out

    def fit(self, counts: dict[str, np.ndarray], rounds: int = 3) -> None:
        """Expectation maximisation on word counts per language."""
        words = list(counts)
        groups = [
            (size, np.array([counts[words[i]] for i in some]), self.edges([words[i] for i in some]))
            for size, rows in _by_length(words).items()
            for some in np.split(rows, range(2000, len(rows), 2000))
        ]
        for _ in range(rounds):
            seen = np.full_like(self.chance, 0.01)
            for size, weight, edges in groups:
                before = self.forward(edges, size, len(weight))
                after = np.zeros_like(before)
                after[size] = weight / np.maximum(before[size], 1e-300)
                for first, end, rows, pieces in sorted(edges, key=lambda e: -e[0]):
                    part = after[end][rows] * self.chance[pieces]
                    after[first][rows] += part
                    np.add.at(seen, pieces, before[first][rows] * part)
            self.chance = seen / seen.sum(axis=0)


def _by_length(words: Sequence[str]) -> dict[int, np.ndarray]:
    sizes = np.array([len(w) for w in words], int)
    return {int(s): np.flatnonzero(sizes == s) for s in np.unique(sizes)}


def words_of(text: str | None) -> list[str]:
    return LETTERS.findall(text.lower()) if isinstance(text, str) else []


def parts(word: str) -> list[str]:
    """The word as the model sees it: marked at its start, long ones in several parts."""
    letters = "▁" + "".join(filter(str.isalpha, word))
    return [letters[a : a + PART] for a in range(0, len(letters), PART)] if len(letters) > 1 else []


def _counted_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        seen = Counter((lang, part) for lang, text in zip(frame["lang"], frame["text"]) for word in words_of(text) for part in parts(word))
        yield pd.DataFrame([(*key, n) for key, n in seen.items()], columns=["lang", "part", "n"])


def fit_on_sample(docs: DataFrame, learn_from: Column, pieces: Sequence[str], most: int = 500) -> PieceModel:
    """A model of the languages in ``lang``, from at most ``most`` texts of each, chosen by a hash of doc_id.

    Only counts of their words reach the driver, no texts.
    """
    known = docs.filter(learn_from & F.col("text").isNotNull() & F.col("lang").isNotNull()).select("doc_id", "lang")
    languages = sorted(r[0] for r in known.select("lang").distinct().collect())
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.withColumn("place", F.row_number().over(by_hash)).filter(F.col("place") <= most).drop("place")
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text")
    found = texts.mapInPandas(_counted_parts, "lang string, part string, n long").groupBy("lang", "part").agg(F.sum("n").alias("n"))
    counts: dict[str, np.ndarray] = {}
    for lang, part, n in sorted(found.collect()):
        counts.setdefault(part, np.zeros(len(languages)))[languages.index(lang)] += n
    model = PieceModel(pieces, languages)
    if counts:
        model.fit(counts)
    return model


def predicted(docs: DataFrame, model: PieceModel) -> DataFrame:
    """``docs`` with lang_pred and score, its probability among the model's languages, from the whole text.

    Texts without a letter, null ones too, are ``und`` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model, place, rows = shared.value, {}, []
        table = np.zeros((0, len(model.languages) + 1))
        for series in texts:
            out = []
            for a in range(0, len(series), 500):
                split = [words_of(t) for t in series.iloc[a : a + 500]]
                wanted = {w for words in split for w in words}
                if len(place) + len(wanted) > CACHED_WORDS:
                    place, table = {}, table[:0]
                new = [w for w in wanted if w not in place]
                cut = [parts(w) for w in new]
                rows = np.zeros((len(new), table.shape[1]))
                owner = np.repeat(np.arange(len(new)), [len(c) for c in cut])
                np.add.at(rows[:, :-1], owner, model.log_chances([p for c in cut for p in c]))
                rows[:, -1] = [len(c) > 0 for c in cut]
                place.update(zip(new, range(len(table), len(table) + len(new))))
                table = np.concatenate([table, rows])
                for words in split:
                    total = table[list(map(place.__getitem__, words))].sum(axis=0)
                    if not words or not total[-1] or not model.languages:
                        out.append(("und", 0.0))
                        continue
                    best = int(total[:-1].argmax())
                    out.append((model.languages[best], float(1 / np.exp(total[:-1] - total[best]).sum())))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    return docs.withColumn("_found", predict("text")).select("*", "_found.*").drop("_found")
