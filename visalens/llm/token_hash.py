"""Vectorised tokenisation and hashing of many texts at once.

A slice of texts becomes one byte buffer.  Words, or single bytes, get a
64-bit hash each, and runs of consecutive ones a hash of the run, all without
a loop per token.  Hashes depend on the text alone, never on the process.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

U = np.uint64
BASE = U(0x9E3779B97F4A7C15)
INVERSE = U(pow(int(BASE), -1, 2**64))
SLICE_BYTES = 1 << 20
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


BYTE = mix(np.arange(1, 257, dtype=U) * BASE)
_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    have = _powers.get(int(base))
    if have is None or len(have) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, U)
        steps[0] = 1
        have = _powers[int(base)] = np.cumprod(steps, dtype=U)
    return have[:n]


def slices(texts: Sequence[str | None], lower: bool = False) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, UTF-8 texts) in slices of about SLICE_BYTES; null is empty."""
    first, size, out = 0, 0, []
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        out.append(raw.lower() if lower else raw)
        size += len(raw)
        if size >= SLICE_BYTES:
            yield first, out
            first, size, out = i + 1, 0, []
    if out:
        yield first, out


def word_hashes(raws: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (a run of bytes other than ASCII white space), and where each text's words begin.

    The second array has one more entry than there are texts.
    """
    data = np.frombuffer(b"\n".join(raws) + b"\n", np.uint8)
    inside = ~SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(data) + 1, U)
    np.cumsum(BYTE[data] * powers(BASE, len(data)), out=total[1:])
    hashes = mix((total[ends] - total[starts]) * powers(INVERSE, len(data) + 1)[starts])
    text_starts = np.cumsum([0] + [len(r) + 1 for r in raws])
    return hashes, np.searchsorted(starts, text_starts)


def run_hashes(tokens: np.ndarray, width: int) -> np.ndarray:
    """Hash of the ``width`` tokens from each position on (fewer results than tokens by width - 1)."""
    n = len(tokens) - width + 1
    if n <= 0:
        return np.zeros(0, U)
    total = np.zeros(len(tokens) + 1, U)
    np.cumsum(tokens * powers(BASE, len(tokens)), out=total[1:])
    return mix((total[width:] - total[:-width]) * powers(INVERSE, len(tokens) + 1)[:n] + U(width))


def shingle_sets(raws: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Per text the sorted distinct hashes of ``width`` consecutive words; shorter texts count as one shingle."""
    words, bounds = word_hashes(raws)
    runs = run_hashes(words, width)
    out = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= width:
            out.append(np.unique(runs[a : b - width + 1]))
        else:
            out.append(run_hashes(words[a:b], b - a) if b > a else np.zeros(0, U))
    return out
