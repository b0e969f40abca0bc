"""Toxicity scores from a string-kernel support vector machine.

Two strings are alike in so far as they share subsequences of three letters,
and a subsequence counts less the more letters it skips. An insult with letters
put between its own, or spelt out letter by letter, therefore stays close to
the plain one. The machine learns on single spans (words, or letters spelt out)
from labelled sentences. It sees each span through its likeness to a bounded
set of landmark spans (the Nyström method), and as that likeness is a sum over
subsequences, the fitted machine folds into one weight for each of them. A
document is as toxic as its most toxic span.
"""

from __future__ import annotations

import pickle
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from presswork.llm.compression import logistic_curve
from presswork.llm.labels import fold, labelled_sample
from presswork.llm.words import read_table

# Labelled documents of each class that the model is fitted on, at most.
PER_CLASS = 2000
LANDMARKS = 120
# Harmless spans among the examples: so many of the commonest and as many others at first, and in
# each further round as many of those that the machine finds most toxic.
HARMLESS = 2000
ROUNDS = 3
FOLDS, HELD_OUT = 5, 0
THRESHOLD = 0.5
SEED = 8
# Weight of the examples of each side against the machine's preference for small weights.
EVIDENCE = 5000
# Weight of each letter that a subsequence spans, and the most it may span.
DECAY = 0.6
REACH = 6
# Longer spans are cut into windows of this many letters, which overlap by half.
WINDOW = 24
# Letters in a word fragment.
FRAGMENT = 5
# A toxic fragment occurs in toxic documents in this share of cases, and is the first to explain so many of them.
TOXIC_SHARE, EXPLAINED = 0.95, 2
# Bytes, roughly, of the span scores that a worker remembers, of which each takes ENTRY beside its letters.
MEMORY, ENTRY = 32 << 20, 120
# Texts whose spans are gathered, and spans scored, at a time.
TEXTS = 256
BATCH = 4096

# Letters a to z are 1 to 26, those outside ASCII share 20 more codes, and the ends of a span are 47.
_OTHERS = 20
_END = 27 + _OTHERS
_LETTERS = _END + 1
_SPELT_OUT = re.compile(r"(?<!\S)(?:\S\W*\s+){3,}\S\W*(?!\S)")
_MARKS = re.compile(r"[\W\d_]+")
_SENTENCE = re.compile(r"(?<=[.!?])\s+|\n")


def spans(text: str) -> set[str]:
    """The distinct words of a text in lower case, and each run of four or more single characters as one word."""
    text = text.lower()
    found = set(text.split())
    found.update("".join(run.split()) for run in _SPELT_OUT.findall(text))
    return found


def _codes(strings: list[str]) -> np.ndarray:
    """One row of letter codes for each string, closed at both ends and padded with zeros.

    What is neither a letter nor outside ASCII is left out, so marks put between letters change nothing.
    """
    points = np.frombuffer(("\n" + "\n".join(strings) + "\n").encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where((points >= 97) & (points <= 122), points - 96, np.where(points >= 128, 27 + points % _OTHERS, 0)).astype(np.int32)
    codes[points == 10] = _END
    codes = codes[codes > 0]
    (ends,) = np.nonzero(codes == _END)
    out = np.zeros((len(strings), int(np.diff(ends).max()) + 1), dtype=np.int32)
    row = np.repeat(np.arange(len(strings)), np.diff(ends))
    out[row, np.arange(len(row)) - ends[row]] = codes[:-1]
    out[np.arange(len(strings)), np.diff(ends)] = _END
    return out


@lru_cache(None)
def _places(width: int) -> tuple[np.ndarray, np.ndarray]:
    """All choices of three places within reach, and the weight of each."""
    places = [(i, j, k) for i in range(width) for k in range(i + 2, min(width, i + REACH)) for j in range(i + 1, k)]
    places = np.array(places, dtype=np.int64).reshape(-1, 3)
    return places.T, (DECAY ** (places[:, 2] - places[:, 0] + 1)).astype(np.float32)


def _subsequences(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the subsequence at each choice of places (0: beyond the end), by string; and the places' weights."""
    codes = _codes(strings)
    (first, middle, last), weights = _places(codes.shape[1])
    ends = codes[:, last]
    return np.where(ends > 0, (codes[:, first] * _LETTERS + codes[:, middle]) * _LETTERS + ends, 0), weights


def _length(found: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What likenesses are divided by, so that long spans are not alike to everything."""
    return np.sqrt((found > 0) @ weights**2 + 1e-9)


def _tables(strings: list[str]) -> np.ndarray:
    """The weight of every possible subsequence, one column for each landmark."""
    out = np.zeros((_LETTERS**3, len(strings)), dtype=np.float32)
    for i, s in enumerate(strings):
        found, weights = _subsequences([s])
        np.add.at(out[:, i], found[0], weights / _length(found, weights)[0])
    out[0] = 0
    return out


def _likeness(strings: list[str], tables: np.ndarray) -> np.ndarray:
    """The kernel between each string and each landmark."""
    out = np.empty((len(strings), tables.shape[1]), dtype=np.float32)
    by_length = np.argsort([len(s) for s in strings], kind="stable")
    for own in np.array_split(by_length, max(1, len(strings) // 64)):
        found, weights = _subsequences([strings[i] for i in own])
        out[own] = np.einsum("p,spm->sm", weights, tables[found], optimize=True) / _length(found, weights)[:, None]
    return out


def support_vector_machine(x: np.ndarray, y: np.ndarray, weights: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps; ``y`` is -1 or 1. The last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w, active = np.zeros(x.shape[1]), np.ones(len(x), dtype=bool)
    for _ in range(steps):
        own = x[active] * weights[active, None]
        w = np.linalg.solve(own.T @ x[active] + ridge * np.eye(len(w)), own.T @ y[active])
        now = y * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return w


class SpanMachine:
    """Scores spans by one weight for each subsequence, and texts by their most toxic span."""

    def __init__(self, weights: np.ndarray, intercept: float):
        self.weights, self.intercept = weights.astype(np.float32), float(intercept)
        self.curve = np.array([1.0, 0.0])  # toxic beyond the boundary, until calibrated
        self.known: dict[str, float] = {}
        self.held = 0

    def __getstate__(self):
        return self.__dict__ | {"known": {}, "held": 0}

    def margins(self, strings: list[str]) -> np.ndarray:
        """Distance of each span to the toxic side of the machine's boundary; of long ones, the most in any window."""
        half = WINDOW // 2
        parts, owner = strings, np.arange(len(strings))
        if any(len(s) > WINDOW for s in strings):
            cut = [[s[i : i + WINDOW] for i in range(0, max(1, len(s) - half), half)] for s in strings]
            parts, owner = [p for own in cut for p in own], np.repeat(owner, [len(own) for own in cut])
        out = np.full(len(strings), -np.inf)
        for i in range(0, len(parts), BATCH):
            found, weights = _subsequences(parts[i : i + BATCH])
            own = (self.weights[found] @ weights) / _length(found, weights) + self.intercept
            np.maximum.at(out, owner[i : i + BATCH], own)
        return out

    def learn(self, texts: list[set[str]]) -> None:
        """Score the spans not met before, those of like length together."""
        new = {s for own in texts for s in own if s not in self.known}
        if self.held > MEMORY:
            self.known, self.held = {}, 0
            new = set().union(*texts)
        self.held += sum(map(len, new)) + ENTRY * len(new)
        ordered = sorted(new, key=len)
        for i in range(0, len(ordered), BATCH):
            part = ordered[i : i + BATCH]
            self.known.update(zip(part, self.margins(part).tolist()))

    def margins_of_texts(self, texts: list[str]) -> np.ndarray:
        """The margin of each text's most toxic span; -1 for texts without any."""
        out = []
        for i in range(0, len(texts), TEXTS):
            found = [spans(t) for t in texts[i : i + TEXTS]]
            self.learn(found)
            out += [max(map(self.known.__getitem__, own), default=-1.0) for own in found]
        return np.array(out)

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.curve[0] * self.margins_of_texts(texts) + self.curve[1], -30, 30)))

    def score_batches(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        """The score of each text; a null counts as empty. Known spans are dropped at the end, as workers live on and serve other steps."""
        for texts in batches:
            yield pa.array(self.scores([t or "" for t in texts.to_pylist()]), pa.float64())
        self.known, self.held = {}, 0
        pa.default_memory_pool().release_unused()


def _fragments(span: str) -> set[str]:
    closed = f"^{span}$"
    return {closed[i : i + FRAGMENT] for i in range(max(1, len(closed) - FRAGMENT + 1))}


def labelled_spans(sample: list[tuple[str, int]]) -> tuple[Counter, Counter]:
    """Toxic spans and harmless ones with their numbers of documents, from the sentences of labelled documents.

    A sentence has its document's label. Spans met in sentences of harmless
    documents are harmless. What makes the other documents toxic are the fewest
    word fragments that explain their labels: again and again the one that
    occurs in most documents still unexplained. Spans with such a fragment are
    toxic. Odd words that copies of one toxic document share are so left aside,
    and the many forms of one insult are found together.
    """
    found = {0: [], 1: []}
    for text, label in sample:
        found[label].append({_MARKS.sub("", s) for sentence in _SENTENCE.split(text) for s in spans(sentence)} - {""})
    harmless = Counter(s for own in found[0] for s in own)
    usual = Counter(f for own in found[0] for f in set().union(*map(_fragments, own)))
    parts = [set().union(*(_fragments(s) for s in own if s not in harmless)) for own in found[1]]
    count = Counter(f for own in parts for f in own)
    suspects = {f for f, n in count.items() if n >= EXPLAINED and n >= TOXIC_SHARE * (n + usual[f])}
    chosen, unexplained = set(), [own & suspects for own in parts]
    while left := Counter(f for own in unexplained for f in own):
        fragment, explained = min(left.items(), key=lambda x: (-x[1], x[0]))
        if explained < EXPLAINED:
            break
        chosen.add(fragment)
        unexplained = [own for own in unexplained if fragment not in own]
    toxic = Counter(s for own in found[1] for s in own if s not in harmless and chosen & _fragments(s))
    return toxic, harmless


def _fit_spans(toxic: Counter, harmless: list[str], marks: list[str]) -> SpanMachine:
    """Fit on spans: toxic ones weigh as many documents as they occur in, and both sides weigh the same."""
    tables = _tables(marks)
    size, axes = np.linalg.eigh(_likeness(marks, tables))
    kept = size > 1e-3
    to_map = axes[:, kept] / np.sqrt(size[kept])
    y = np.repeat([1.0, -1.0], [len(toxic), len(harmless)])
    weights = np.r_[np.array(list(toxic.values())) / toxic.total(), np.full(len(harmless), 1 / len(harmless))]
    w = support_vector_machine(_likeness([*toxic, *harmless], tables) @ to_map, y, weights * EVIDENCE)
    return SpanMachine(tables @ (to_map @ w[:-1]), w[-1])


def fit(sample: list[tuple[str, int]], toxic_share: float = 0.5) -> SpanMachine:
    """Fit on pairs of text and label, 1 for toxic.

    ``toxic_share`` is the share of toxic text among the documents to be scored,
    which the sample need not reflect. Without examples of both classes nothing
    is known to be toxic, and every score is the same, below THRESHOLD.
    """
    toxic, harmless = labelled_spans(sample[::2])
    machine = SpanMachine(np.zeros(_LETTERS**3), -1.0)
    if not toxic or not harmless:
        return machine
    draw = np.random.default_rng(SEED)
    common = [s for s, _ in harmless.most_common()]
    examples = dict.fromkeys(common[:HARMLESS] + [common[i] for i in draw.permutation(len(common))[:HARMLESS]])
    hardest = list(examples)[: LANDMARKS // 2]
    for _ in range(ROUNDS):
        marks = [s for s, _ in toxic.most_common(LANDMARKS // 2)] + hardest[: LANDMARKS // 2]
        machine = _fit_spans(toxic, list(examples), marks)
        hardest = [common[i] for i in np.argsort(-machine.margins(common), kind="stable")[:HARMLESS]]
        examples |= dict.fromkeys(hardest)
    rest = sample[1::2]
    if len({label for _, label in rest}) == 2:
        machine.curve = logistic_curve(machine.margins_of_texts([t for t, _ in rest]), np.array([label for _, label in rest]))
        machine.curve[1] += np.log(toxic_share / (1 - toxic_share))
    return machine


@lru_cache(2)
def _loaded(data: bytes) -> SpanMachine:
    return pickle.loads(data)


def toxicity_score(spark: SparkSession, text: Column, machine: SpanMachine) -> Column:
    """Probability from 0 to 1 that each whole text is toxic; a null text counts as empty."""
    shared = spark.sparkContext.broadcast(pickle.dumps(machine))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _loaded(shared.value).score_batches(batches)

    return score(text)


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> SpanMachine:
    """Fit on a bounded sample of the labelled documents; every fifth fold is never learnt from."""
    known = labels.filter(fold(F.col("doc_id"), FOLDS) != HELD_OUT)
    toxic_share = known.agg(F.avg("toxic")).first()[0]
    return fit(labelled_sample(docs, known, "toxic", PER_CLASS, SEED), toxic_share)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document of ``documents`` for toxic language."""
    docs = read_table(spark, tables_dir, "documents")
    machine = fit_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return docs.select(
        "doc_id",
        (fold(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        toxicity_score(spark, F.col("text"), machine).alias("score"),
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
