"""Byte-level BPE: token ids of whole texts, and texts back from ids.

Merging pairs one by one takes quadratic time on long pieces. Here the longest
vocabulary entry is matched at each position and kept if it may stand next to
the token before it, that is, if no merge across their border comes before the
merges inside them. Otherwise a shorter match is tried, or the last token
is taken back. A sequence in which all neighbours are compatible is the one that
the merges would give, each position is given up at most once, and verdicts on
pairs are remembered, so the time is linear in the length of the piece.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import ahocorasick
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.remembered import Remembered
from presswork.llm.words import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Text is cut into pieces by this pattern before any bytes are merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded pieces, and as many pair verdicts, in a generation of a worker's memory.
MEMORY = 1 << 18
# Texts whose ids a worker holds at a time as Python numbers, which take many times the space of the text.
AT_ONCE = 100


class BytePairs:
    """Encoder and decoder for one vocabulary of ranked byte strings."""

    def __init__(self, rank_lines: bytes):
        entries = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.by_rank = pa.array([self.tokens.get(rank) for rank in range(max(self.tokens) + 1)], pa.large_binary())
        self.sizes = {rank: len(token) for rank, token in self.tokens.items()}
        # The next longest vocabulary entry that each one begins with; -1 for single bytes.
        self.shorter = {
            rank: next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), -1)
            for rank, token in self.tokens.items()
        }
        # One character per byte, as the automaton works on strings.
        self.matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in self.ranks.items():
            self.matcher.add_word(token.decode("latin-1"), rank)
        self.matcher.make_automaton()
        self.pieces = regex.compile(SPLIT).findall
        self.id_texts = [str(rank) for rank in range(max(self.tokens) + 1)]
        self.compatible = Remembered(self._compatible, MEMORY)
        self.encoded = Remembered(self._encode_piece, MEMORY)

    def _last_merge(self, token: bytes) -> tuple[bytes, bytes] | None:
        """The two parts that merging by rank joins last to make this token; None for bytes and for tokens it never makes."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            rank, i = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                return None
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return tuple(parts) if len(parts) == 2 else None

    @lru_cache(None)
    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, int]]:
        """What has stood at the token's left (0) or right (1) edge while it was made, each with the rank of the merge that took it in."""
        parts, until = [(token, len(self.ranks))], token
        while merged := self._last_merge(until):
            parts.append((merged[side], self.ranks[until]))
            until = merged[side]
        return parts if len(until) == 1 else []

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Whether merging the two tokens' bytes gives these tokens again.

        It does unless something at the border merges before either side is
        taken into its own token; of merges of equal rank, the leftmost is first.
        """
        left, right = pair
        befores, afters = self._edge(self.tokens[left], 1), self._edge(self.tokens[right], 0)
        rank_of, never = self.ranks.get, len(self.ranks)
        for before, taken_left in befores:
            for after, taken_right in afters:
                rank = rank_of(before + after, never)
                if rank < taken_left and rank <= taken_right and rank != never:
                    return False
        return bool(befores and afters)

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode()
        if data in self.ranks:
            return (self.ranks[data],)
        sizes, shorter, compatible = self.sizes, self.shorter, self.compatible
        text, match = data.decode("latin-1"), self.matcher.iter_long
        # Longest matches one after the other; places that lie between them are looked up when they are needed.
        longest = {end + 1 - sizes[token]: token for end, token in match(text)}
        found, at, last = [], 0, len(data)
        given_up = bytearray(last + 1)
        token = longest[0]
        while True:
            end = at + sizes[token]
            if not given_up[end] and (not found or compatible[found[-1], token]):
                found.append(token)
                if end == last:
                    return tuple(found)
                at = end
                token = longest[at] if at in longest else next(match(text, at))[1]
            elif (token_before := shorter[token]) >= 0:
                token = token_before
            else:
                given_up[at] = 1
                token = found.pop()
                at -= sizes[token]

    def encode(self, text: str) -> list[int]:
        """Token ids of the whole text; strings of special tokens are ordinary text."""
        return list(chain.from_iterable(map(self.encoded.__getitem__, self.pieces(text))))

    def encode_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """Token ids of each text, ``AT_ONCE`` texts at a time; a null or empty text has none.

        What was remembered is dropped at the end, as workers live on and serve other steps.
        """
        for texts in batches:
            for start in range(0, len(texts), AT_ONCE):
                yield pa.array([self.encode(t.as_py() or "") for t in texts.slice(start, AT_ONCE)], pa.list_(pa.int32()))
        self.encoded.forget()
        self.compatible.forget()
        pa.default_memory_pool().release_unused()

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The bytes of each list of token ids; none for a null."""
        tokens = pa.LargeListArray.from_arrays(lists.offsets.cast(pa.int64()), self.by_rank.take(lists.values))
        return pc.binary_join(tokens, pa.scalar(b"", pa.large_binary())).cast(pa.binary())


@lru_cache(2)
def _loaded(rank_lines: bytes) -> BytePairs:
    return BytePairs(rank_lines)


def share_vocabulary(spark: SparkSession, folder: str | None = None, name: str = RANK_FILE) -> Broadcast:
    """Send a rank file, under a megabyte, from the driver to the workers.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(text: Column, vocabulary: Broadcast) -> Column:
    """Token ids of each text, as ``array<int>``; a null or empty text has none."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _loaded(vocabulary.value).encode_batches(batches)

    # Declared non-deterministic so that the optimizer never copies the call: each text is encoded once.
    return ids.asNondeterministic()(text)


def decode(ids: Column, vocabulary: Broadcast) -> Column:
    """The UTF-8 bytes that the token ids stand for."""

    @F.arrow_udf("binary")
    def data(lists: pa.Array) -> pa.Array:
        return _loaded(vocabulary.value).decode(lists)

    return data(ids)


def encode_documents(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Rows of ``(doc_id, ids)``, one for each row of ``docs``, repeated ids and null texts included."""
    return docs.select("doc_id", encode(F.col("text"), vocabulary).alias("ids"))


def round_trip(text: Column, vocabulary: Broadcast) -> Column:
    """Encode each text and decode its ids again: ``n_tokens``, and SHA-256 digests of the ids, joined by commas, and of the bytes.

    Both happen in one step, so that ids never leave the worker.
    """

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        own = _loaded(vocabulary.value)
        token, id_text, rows = own.tokens.__getitem__, own.id_texts.__getitem__, []
        for text in texts:
            ids = own.encode(text.as_py() or "")
            written, decoded = ",".join(map(id_text, ids)), b"".join(map(token, ids))
            rows.append((len(ids), sha256(written.encode()).hexdigest(), sha256(decoded).hexdigest()))
        names = ("n_tokens", "ids_sha256", "decoded_sha256")
        columns = zip(*rows) if rows else ([],) * 3
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))], names=names)

    return digests.asNondeterministic()(text)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document of ``documents``: token count, and digests of ids and decoded bytes."""
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", round_trip(F.col("text"), share_vocabulary(spark)).alias("made")).select("doc_id", "made.*")
