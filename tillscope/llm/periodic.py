"""Finding stretches of a text in which a few words repeat over and over.

A run is a longest possible stretch of words that repeats with a smallest
period q (words q apart are equal) at least four times. Texts with long runs
come from stuck generators, broken crawls and tables of equal cells.

The search works at dyadic scales: scale s finds the periods from s to 2s - 1.
A run with such a period is at least 4s words long, so it contains two
neighbouring blocks of s words that start at multiples of s and occur again q
words later. The sums of squared differences between a block and every place
in the window after it are one convolution; a sum of zero is an occurrence,
and its distance is a seed that is extended to both sides. Convolutions are
number-theoretic transforms modulo several primes whose product exceeds every
possible sum, so a sum is zero exactly if it is zero modulo each of them.

Blocks that can't take part are left out first: those with a word that does
not come back within 2s words, and those deep inside a run that is known
already, where a longer period would be a multiple of the shorter one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tillscope.llm.batches import runs_of_rows
from tillscope.llm.storage import free_name

REPEATS = 4
SHORTEST_RUN = 6
# Primes with a generator of their multiplicative group; each has transforms of up to 2^25 values at least.
PRIMES = ((2013265921, 31), (469762049, 3), (167772161, 3))
# Values transformed at once: bounds the memory of one convolution step.
TRANSFORMED_AT_ONCE = 1 << 20
RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


@cache
def _powers(prime: int, root: int, size: int) -> np.ndarray:
    """The first ``size / 2`` powers of a ``size``-th root of one."""
    step = pow(root, (prime - 1) // size, prime)
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(step, len(powers), prime)) % np.uint64(prime)])
    return powers


def _forward(rows: np.ndarray, prime: int, root: int) -> np.ndarray:
    """Transform of every row (a power of two long); results come in bit-reversed order."""
    count, size = rows.shape
    powers, p = _powers(prime, root, size), np.uint64(prime)
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.empty_like(pairs)
        rows[:, :, 0] = (low + high) % p
        rows[:, :, 1] = (low + p - high) * powers[:: size // (2 * half)] % p
        half //= 2
    return rows.reshape(count, size)


def _backward(rows: np.ndarray, prime: int, root: int) -> np.ndarray:
    """The inverse of ``_forward``."""
    count, size = rows.shape
    powers, p = _powers(prime, pow(root, -1, prime), size), np.uint64(prime)
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * powers[:: size // (2 * half)] % p
        rows = np.empty_like(pairs)
        rows[:, :, 0] = (low + high) % p
        rows[:, :, 1] = (low + p - high) % p
        half *= 2
    return rows.reshape(count, size) * np.uint64(pow(size, -1, prime)) % p


def block_occurrences(words: np.ndarray, blocks: np.ndarray, s: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the ``s`` words from each of ``blocks`` occur again, s to 2s - 1 words later.

    Returns (block start, distance) of every occurrence. ``words`` are numbers
    from 0.
    """
    largest = int(words.max(initial=0)) + 1 if len(blocks) else 0
    words = np.append(words, largest)  # stands for all places after the end, where nothing occurs
    used, product = 0, 1
    while product <= s * largest * largest:
        product *= PRIMES[used][0]
        used += 1
    starts, distances = [], []
    at_once = max(TRANSFORMED_AT_ONCE // (2 * s), 1)
    for first in range(0, len(blocks), at_once):
        here = blocks[first : first + at_once]
        block = words[here[:, None] + np.arange(s)].astype(np.uint64)
        window = words[np.minimum(here[:, None] + np.arange(s, 3 * s - 1), len(words) - 1)].astype(np.uint64)
        same = np.ones((len(here), s), bool)
        for prime, root in PRIMES[:used]:
            p = np.uint64(prime)
            squares = np.zeros((len(here), 2 * s), np.uint64)
            np.cumsum(window * window % p, axis=1, out=squares[:, 1:])
            turned, padded = np.zeros((2, len(here), 2 * s), np.uint64)
            turned[:, :s] = block[:, ::-1] % p
            padded[:, :-1] = window % p
            products = _forward(turned, prime, root) * _forward(padded, prime, root) % p
            products = _backward(products, prime, root)[:, s - 1 : 2 * s - 1]
            of_block = (block * block % p).sum(axis=1, dtype=np.uint64)[:, None]
            same &= (of_block + squares[:, s:] - squares[:, :s] + 2 * (p - products)) % p == 0
        row, shift = np.nonzero(same)
        starts.append(here[row])
        distances.append(shift + s)
    return np.concatenate(starts or [blocks]), np.concatenate(distances or [blocks])


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many values from the start of ``left`` equal those of ``right``, compared in growing steps."""
    done, step, size = 0, 32, min(len(left), len(right))
    while done < size:
        differ = left[done : min(done + step, size)] != right[done : min(done + step, size)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, step * 4
    return size


def _next_occurrence(words: np.ndarray) -> np.ndarray:
    """Distance from each word to its next occurrence; very large where there is none."""
    order = np.argsort(words, kind="stable")
    distance = np.full(len(words), np.iinfo(np.int64).max)
    again = words[order[1:]] == words[order[:-1]]
    distance[order[:-1][again]] = (order[1:] - order[:-1])[again]
    return distance


def find_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words``, by start, then period.

    ``words`` are numbers from 0; no run is longer than ``longest`` words.
    """
    longest = len(words) if longest is None else longest
    found: dict[tuple[int, int], int] = {}
    known_end = np.zeros(len(words), np.int64)  # where the longest known run over each word ends
    farthest = _next_occurrence(words)  # per block of s words, its largest distance
    s = 1
    while REPEATS * s <= longest:
        starts = np.arange(len(farthest)) * s
        comes_back = farthest < 2 * s
        beside = np.zeros(len(farthest) + 2, bool)
        beside[1:-1] = comes_back
        chosen = comes_back & (beside[2:] | beside[:-2])
        chosen[chosen] = known_end[starts[chosen]] < starts[chosen] + 3 * s - 1
        at, distance = block_occurrences(words, starts[chosen], s)
        _extend(words, at, distance, s, found, known_end)
        even = len(farthest) // 2 * 2
        farthest = np.maximum(farthest[:even:2], farthest[1:even:2])
        s *= 2
    return sorted((start, end - start, q) for (start, end), q in found.items())


def _extend(words, at, distance, s, found, known_end) -> None:
    """Extend each seed whose following block repeats at the same distance, and note the runs in ``found``."""
    code = distance * (len(words) + s) + at
    code = np.sort(code[np.isin(code + s, code)])
    here = 0
    while here < len(code):
        q, p = divmod(int(code[here]), len(words) + s)
        end = p + q + _agreeing(words[p:], words[p + q :])
        start = p - _agreeing(words[:p][::-1], words[: p + q][::-1])
        if end - start >= max(SHORTEST_RUN, REPEATS * q):
            found[start, end] = min(q, found.get((start, end), q))
            np.maximum(known_end[start:end], end, out=known_end[start:end])
        # All seeds with this distance up to here lie in the same stretch.
        here = max(here + 1, int(np.searchsorted(code, q * (len(words) + s) + end - q)))


def _runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of every list of words. The lists are searched as one, with a separator that never repeats after each."""
    sizes = np.array([len(words) + 1 for words in texts])
    ends = np.cumsum(sizes)
    numbers = {word: number for number, word in enumerate(set().union(*texts))}
    joined = np.empty(int(ends[-1]), np.int64)
    for end, size, words in zip(ends.tolist(), sizes.tolist(), texts):
        joined[end - size : end - 1] = np.fromiter(map(numbers.__getitem__, words), np.int64, size - 1)
    joined[ends - 1] = len(numbers) + np.arange(len(texts))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(joined, int(sizes.max()) - 1):
        text = int(np.searchsorted(ends, start, "right"))
        runs[text].append((start - int(ends[text] - sizes[text]), length, period))
    return runs


def _collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that only repeat: each run keeps its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with two new columns: ``runs``, and ``collapsed``, the text with each run cut to one period.

    Words are separated by ASCII white space and numbered from 0; ``runs`` has
    (start, length, period) in words, by start, then period. The collapsed text
    joins its words by single spaces. Null and empty texts have no runs and an
    empty collapsed text. Every row is kept with its columns; whole texts are
    searched, however long.
    """
    names = [free_name(docs, "runs"), free_name(docs, "collapsed")]
    at = docs.columns.index("text")
    arrow_run = pa.list_(pa.struct([(f.name, pa.int64()) for f in RUN]))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in runs_of_rows(batches, at):
            # bytes.split() splits at ASCII white space alone.
            texts = [(text or "").encode().split() for text in batch.column(at).to_pylist()]
            runs = _runs_of_texts(texts)
            collapsed = [_collapse(words, found).decode() for words, found in zip(texts, runs)]
            structs = [[dict(zip(RUN.names, run)) for run in found] for found in runs]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(structs, arrow_run), pa.array(collapsed, pa.string())],
                [*batch.schema.names, *names],
            )

    added = [StructField(names[0], ArrayType(RUN)), StructField(names[1], StringType())]
    return docs.mapInArrow(add, StructType([*docs.schema.fields, *added]))
