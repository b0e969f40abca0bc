"""Pack documents into training sequences of a fixed length, with hardly a gap.

How pieces fit together depends on their lengths alone, of which there are no
more than the capacity. So the plan is made on the counts per length. It lists
patterns, such as 1500 + 500 + 48 tokens, each with the number of sequences
that follow it. A pattern takes the longest piece left and looks up whether one,
two or three other lengths fill the gap exactly. If none do, the longest piece
that fits goes in and the gap is looked up again. A consumed pattern is repeated
until one of its lengths runs out. What can't fill a sequence exactly is placed
into the tightest gap.

Each piece then finds its place by its length and its number among the pieces of
that length. No sequence is built up in one place, and no length fills a task.
"""

from __future__ import annotations

import math
import os
import struct
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from presswork.llm.remembered import Remembered
from presswork.llm.stored import stored
from presswork.llm.words import read_table

CAPACITY = 2048
VOCABULARY = "word_bpe_49k.json"
# Ends each document.
END = 0
# Pieces of one length that are numbered in one group.
ROWS_PER_CELL = 50_000
# Encoded words in a generation of a worker's memory, of about 200 bytes each.
MEMORY = 1 << 19
LATIN_END = "\u0250"

_PIECES = "doc_id long, piece int, start long, length long, ids binary"


class WordEncoder:
    """Token ids as little-endian 32-bit numbers.

    The vocabulary joins no tokens across white space, so that words can be encoded one by one and remembered.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # in a text, their names are ordinary text
        # Small Latin letters are already in the form, and in the one part, that other words must first be brought into.
        self.plain = Tokenizer.from_str(vocabulary)
        self.plain.normalizer = None
        self.plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.words = Remembered(self._encode_word, MEMORY)

    def _encode_word(self, word: str) -> bytes:
        # A full stop or comma after a letter or number is a token of its own, and capitals count as small.
        if word[-1:] in (".", ",") and word[-2:-1].isalnum():
            return self.words[word[:-1]] + self.words[word[-1]]
        if word.isascii() and (small := word.lower()) != word:
            return self.words[small]
        plain = word.isalpha() and word.islower() and max(word) < LATIN_END
        ids = (self.plain if plain else self.tokenizer).encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


def cut_into_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of each document in pieces of at most ``capacity``: ``(doc_id, piece, start, length, ids)``.

    ``ids`` holds little-endian 32-bit numbers. A document ends with the id 0, so
    a null or empty text gives one piece of that id alone; only documents longer
    than ``capacity`` are cut. ``vocabulary`` is the path of a tokenizer file,
    by default ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    width = 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + END.to_bytes(4, "little")
                parts = (ids[at : at + width] for at in range(0, len(ids), width))
                rows.extend((doc_id, i, i * capacity, len(part) // 4, part) for i, part in enumerate(parts))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
            columns = zip(*rows) if rows else ([] for _ in kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(cut, _PIECES)


class _Lengths:
    """How many pieces of each length are left, and which sums two of the lengths make."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        self.left[list(counts)] = list(counts.values())
        there = (self.left > 0).astype(np.int64)
        self.pairs = np.rint(np.convolve(there, there)[: capacity + 1]).astype(np.int64)

    def take(self, pattern: Counter, times: int) -> None:
        for length, n in pattern.items():
            self.left[length] -= n * times
            if not self.left[length]:  # no sum with this length any more
                there = (self.left > 0).astype(np.int64)
                self.pairs[length:] -= 2 * there[: len(there) - length]
                if 2 * length < len(self.pairs):
                    self.pairs[2 * length] -= 1

    def longest(self, limit: int) -> int:
        """The greatest length of at most ``limit`` that is left, or 0."""
        there = np.flatnonzero(self.left[: limit + 1])
        return int(there[-1]) if len(there) else 0

    def _pair(self, gap: int, spare: np.ndarray) -> tuple[int, ...] | None:
        firsts = np.arange(gap - 1, (gap - 1) // 2, -1)
        fits = (spare[firsts] > 0) & (spare[gap - firsts] > 0) & ((2 * firsts != gap) | (spare[firsts] > 1))
        at = int(fits.argmax()) if len(fits) else 0
        return (int(firsts[at]), gap - int(firsts[at])) if len(fits) and fits[at] else None

    def complement(self, gap: int, taken: Counter) -> tuple[int, ...] | None:
        """One, two or three lengths that fill the gap exactly beside those taken, the longest first."""
        spare = self.left
        if taken:
            spare = spare.copy()
            for length, n in taken.items():
                spare[length] -= n
        if spare[gap] > 0:
            return (gap,)
        if self.pairs[gap] and (pair := self._pair(gap, spare)):
            return pair
        firsts = np.arange(gap - 2, 0, -1)
        for first in firsts[(spare[firsts] > 0) & (self.pairs[gap - firsts] > 0)].tolist():
            spare[first] -= 1
            pair = self._pair(gap - first, spare)
            spare[first] += 1
            if pair:
                return (first, *pair)
        return None


def plan_patterns(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths, each with the number of sequences that follow it, which use up all ``counts``."""
    lengths, full = _Lengths(counts, capacity), []
    rest: Counter[int] = Counter()
    while first := lengths.longest(capacity):
        pattern, gap = Counter({first: 1}), capacity - first
        while gap:
            exact = lengths.complement(gap, pattern)
            if exact:
                pattern.update(exact)
                gap = 0
                break
            spare = lengths.left[: gap + 1].copy()
            for length, n in pattern.items():
                if length <= gap:
                    spare[length] -= n
            fitting = np.flatnonzero(spare > 0)
            if not len(fitting):
                break
            pattern[int(fitting[-1])] += 1
            gap -= int(fitting[-1])
        if gap:  # this length has no exact filling left
            times = int(lengths.left[first])
            rest[first] += times
            lengths.take(Counter({first: 1}), times)
        else:
            times = min(int(lengths.left[length]) // n for length, n in pattern.items())
            full.append((tuple(sorted(pattern.elements(), reverse=True)), times))
            lengths.take(pattern, times)
    return full + _best_fit(rest, capacity)


def _best_fit(counts: Counter[int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Place the longest first, each into the tightest gap; sequences with the same lengths are handled together."""
    open_gaps: dict[int, Counter[tuple[int, ...]]] = {capacity: Counter()}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            gap = min((g for g, found in open_gaps.items() if g >= length and found), default=capacity)
            pattern, there = next(iter(open_gaps[gap].items()), ((), math.ceil(left / (capacity // length))))
            times = min(left, there)
            if pattern:
                open_gaps[gap][pattern] -= times
                open_gaps[gap] += Counter()  # drops patterns that no sequence follows any more
            open_gaps.setdefault(gap - length, Counter())[(*pattern, length)] += times
            left -= times
    return [item for found in open_gaps.values() for item in found.items()]


def _slots(patterns: list[tuple[tuple[int, ...], int]], starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For runs of pieces in order of their number: the first number, the sequence that it goes to, and the offset there."""
    taken, rows, sequence = starts.copy(), [], 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            rows.append((int(taken[length]), sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3)
    return table[:, 0], table[:, 1], table[:, 2]


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place in that sequence where each piece starts.

    Needs ``doc_id``, ``piece`` and ``length``, from 1 to ``capacity``, and reads
    the table twice. Sequences are numbered from 0 and have no gaps but at their
    end. The driver plans on one count per length.
    """
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    by_length = np.array([counts.get(length, 0) for length in range(capacity + 1)], dtype=np.int64)
    starts = np.cumsum(by_length) - by_length
    first, sequence, offset = _slots(plan_patterns(counts, capacity), starts)
    # Pieces are numbered in small cells, which begin where the counts of those before them end.
    cells = F.get(F.lit((-(-by_length // ROWS_PER_CELL)).tolist()), F.col("length").cast("int"))
    celled = pieces.withColumn("_cell", F.pmod(F.xxhash64("doc_id", "piece"), F.greatest(cells, F.lit(1))))
    earlier = Window.partitionBy("length").orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    before = F.get(F.lit(starts.tolist()), F.col("length").cast("int")) + F.coalesce(F.sum("count").over(earlier), F.lit(0))
    cell_starts = celled.groupBy("length", "_cell").count().select("length", "_cell", before.alias("_start"))
    within = Window.partitionBy("length", "_cell").orderBy("doc_id", "piece")
    numbered = celled.join(cell_starts, ["length", "_cell"]).withColumn("_number", F.col("_start") + F.row_number().over(within) - 1)

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(numbers: pa.Array) -> pa.Array:
        number = numbers.to_numpy()
        run = np.searchsorted(first, number, side="right") - 1
        columns = [pa.array(sequence[run] + number - first[run]), pa.array(offset[run])]
        return pa.StructArray.from_arrays(columns, names=["sequence_id", "offset"])

    return numbered.withColumn("_place", place("_number")).select(*pieces.columns, "_place.sequence_id", "_place.offset")


def join_sequences(packed: DataFrame) -> DataFrame:
    """``(sequence_id, ids)`` from packed pieces that hold their ``ids``."""
    in_order = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.aggregate(in_order, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"])).alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of ``documents`` in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = cut_into_pieces(read_table(spark, tables_dir, "documents"))
    return pack_pieces(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))))
