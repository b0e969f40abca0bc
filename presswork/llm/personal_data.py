"""Find personal data in text: strict formats first, then what looks like them.

Four strict formats (mail address, IP address, card number, phone number) are
always found. Generators with high recall then propose further spans, and
boosted trees judge them by their form and by what stands before them. The trees
learn from the corpus itself: a proposal that overlaps a strict match is an
example of personal data. The others are not labelled: many may be personal data
too, so the trees only rank by likeness. Proposals are taken from the score on that
keeps nearly all known ones of their kind in a held-out part.
The fitted trees become one SQL condition, so that texts are read in place,
without moving rows.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from presswork.llm.stored import stored
from presswork.llm.words import read_table

KINDS = ("email", "ip", "card", "phone")
# Each pattern takes the leftmost match at once: \G and the lookbehind only keep it from trying every place of a long run.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Proposals of personal data, by the kind that they would be.
PROPOSED = {
    "email": r"[^\x00-\x20,;<>()@]++@[^\x00-\x20,;<>()@]++",
    "phone": r"\(?(?<![0-9])[0-9]{2,4}\)?[\x20./-][0-9]{2,4}(?:[\x20./-][0-9]{2,5})++",
    "card": r"(?<![0-9])[0-9]{9,}+",
}
# Proposals of each class, known or not, that the trees are fitted on, at most; all other known ones set the threshold.
FIT_PROPOSALS = 8000
TREES, DEPTH = 10, 4
# Share of the known proposals among the held-out ones that must be accepted.
KEPT = 0.95
CONTEXT = 16
SEED = 3

FEATURES = {
    "n_digits": "length(regexp_replace(c.value, '[^0-9]', ''))",
    "n_groups": "regexp_count(c.value, '[0-9]+')",
    "n_letters": r"regexp_count(c.value, '\\p{L}')",
    "n_dots": "regexp_count(c.value, '[.]')",
    "n_dashes": "regexp_count(c.value, '-')",
    "brackets": "int(contains(c.value, '('))",
    "at_sign": "int(contains(c.value, '@'))",
    "assigned": "int(right(c.before, 3) rlike '[=:\"]')",
    "glued": r"int(right(c.before, 1) rlike '[\\p{L}0-9]')",
    # A country code would give the answer away.
    "context_digits": "regexp_count(regexp_replace(c.before, '[+][0-9 ()-]*$', ''), '[0-9]')",
}

_SPAN = "array<struct<kind:int,start:int,end:int,value:string,before:string>>"


def _passes(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(256)) <= 255)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    # Luhn: from the right, every second digit counts twice, less 9 where that has two digits.
    even = F.lpad(digits, 20, "0")

    def counted(total: Column, i: Column) -> Column:
        digit = F.substr(even, i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    luhn = F.aggregate(F.sequence(F.lit(1), F.lit(20)), F.lit(0), counted) % 10 == 0
    return F.when(F.length(digits).between(13, 19), luhn).otherwise(False)


def _located(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """Matches of one pattern with their places in code points: what lies between matches tells where they are."""
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value")
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("spans"))

    def step(done: Column, part: Column) -> Column:
        begin = done.at + F.length(part.gap)
        end = begin + F.coalesce(F.length(part.value), F.lit(0))
        span = F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), begin.alias("start"), end.alias("end"), part.value.alias("value"),
            F.right(part.gap, F.lit(CONTEXT)).alias("before"),
        )
        taken = part.value.isNotNull() & (_passes(kind, part.value) if strict else F.lit(True))
        return F.struct(end.alias("at"), F.when(taken, F.array_append(done.spans, span)).otherwise(done.spans).alias("spans"))

    return F.aggregate(parts, start, step, lambda done: done.spans)


def _found(text: Column, patterns: dict[str, str], strict: bool) -> Column:
    """All matches, in order of kind and place; texts without ``@`` or digits are not searched for them."""
    none = F.array().cast(_SPAN)
    may = {
        "email": F.contains(text, F.lit("@")),
        "ip": text.rlike("[0-9][.]"),
        "card": text.rlike("[0-9][ -]?[0-9]"),
        "phone": text.rlike(r"\+[0-9]" if strict else "[0-9]{2}"),
    }
    lists = [
        F.when(may[kind], _located(text, kind, pattern, strict)).otherwise(none)
        for kind, pattern in sorted(patterns.items(), key=lambda x: KINDS.index(x[0]))
    ]
    return F.concat(*lists)


def _searched(docs: DataFrame) -> DataFrame:
    """Rows of ``(doc, text, strict, proposed)``; proposals have their features, and whether they overlap a strict match."""
    text = F.coalesce("text", F.lit(""))
    features = ", ".join(f"'{name}', double({sql})" for name, sql in FEATURES.items())
    proposed = F.expr(
        "transform(proposals, c -> named_struct('kind', c.kind, 'start', c.start, 'end', c.end, "
        f"'known', exists(strict, s -> s.start < c.end and c.start < s.end), {features}))"
    )
    return (
        docs.select(F.struct("*").alias("doc"), text.alias("text"))
        .select("doc", "text", _found(F.col("text"), STRICT, True).alias("strict"), _found(F.col("text"), PROPOSED, False).alias("proposals"))
        .select("doc", "text", "strict", proposed.alias("proposed"))
    )


def _tree_sql(lines: Iterator[str]) -> str:
    """One printed decision tree as nested SQL conditions."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return line.split()[1]
    feature, limit = line.removeprefix("If (feature ").rstrip(")").split(" <= ")
    yes = _tree_sql(lines)
    next(lines)  # the line of the else branch
    return f"if(c.{list(FEATURES)[int(feature)]} <= {limit}D, {yes}D, {_tree_sql(lines)}D)".replace("DD", "D").replace(")D", ")")


def fit_proposals(searched: DataFrame) -> str | None:
    """A SQL condition on a proposal ``c`` that accepts it; None if the corpus has no examples of both sorts."""
    draw = F.xxhash64(F.lit(SEED), "doc").alias("draw")
    rows = stored(searched.filter(F.size("proposed") > 0).select(draw, F.explode("proposed").alias("c")).select("draw", "c.*"))
    # Drawn by hash from the whole table, whatever the order of its rows; a third is never fitted on.
    drawn = [rows.filter(f"known = {known} and pmod(draw, 3) > 0").orderBy("draw", "start", "kind").limit(FIT_PROPOSALS) for known in ("true", "false")]
    chosen = drawn[0].union(drawn[1]).persist()
    learnt = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(chosen).withColumn("label", F.col("known").cast("int"))
    if learnt.select("label").distinct().count() < 2:
        chosen.unpersist()
        return None
    model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=SEED).fit(learnt)
    trees = [
        f"{weight!r}D * {_tree_sql(iter(tree.toDebugString.splitlines()[1:]))}" for weight, tree in zip(model.treeWeights, model.trees)
    ]
    score = " + ".join(trees)
    last = chosen.filter("known").agg(F.max("draw")).first()[0]
    chosen.unpersist()
    held_out = rows.filter(F.expr("pmod(draw, 3) = 0") | (F.col("draw") > last)).select(F.struct("*").alias("c")).select(F.expr(score).alias("score"), "c")
    counts = held_out.filter("c.known").groupBy("c.kind", "score").count().orderBy(F.desc("score")).collect()
    if not counts:
        return None

    def limit(of: list[Row]) -> float:
        left = KEPT * sum(row["count"] for row in of)
        for row in of:
            left -= row["count"]
            if left <= 0:
                break
        return row.score

    # A kind without known proposals takes the limit of all kinds together.
    kinds = "".join(f" when {kind} then {limit([row for row in counts if row.kind == kind])!r}D" for kind in sorted({row.kind for row in counts}))
    return f"{score} >= case c.kind{kinds} else {limit(counts)!r}D end"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Rows of ``(doc, text, strict, added)``; ``doc`` is the whole input row, the others are the text and its spans.

    A span has a ``kind`` (a place in ``KINDS``), a ``start`` and an ``end``
    (exclusive) in code points. Strict ones are in order of kind and place.
    Added ones overlap none of them. Needs ``text``; a null text counts as empty,
    repeated rows are searched one by one, an empty table gives no rows.
    """
    searched = _searched(docs)
    accepted = fit_proposals(searched)
    short = "transform({}, c -> named_struct('kind', c.kind, 'start', c.start, 'end', c.end))"
    added = f"filter(proposed, c -> not c.known and {accepted})" if accepted else "filter(proposed, c -> false)"
    return searched.select("doc", "text", F.expr(short.format("strict")).alias("strict"), F.expr(short.format(added)).alias("added"))


def redact(text: Column, spans: Column) -> Column:
    """The text with a mark such as [EMAIL] in place of each span; of spans that overlap, the first gives the mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    marks = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))

    def step(done: Column, span: Column) -> Column:
        between = F.substr(text, done.at + 1, span.start - done.at)
        parts = F.concat(done.parts, F.array(between, F.get(marks, span.kind)))
        return F.struct(F.greatest(done.at, span.end).alias("at"), F.when(span.start >= done.at, parts).otherwise(done.parts).alias("parts"))

    def closed(done: Column) -> Column:
        return F.concat(F.array_join(done.parts, ""), F.substr(text, done.at + 1, F.length(text)))

    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))))
    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(in_order, start, step, closed))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of strict matches, their digest, and all spans, for every document of ``documents``."""
    names = F.array(*map(F.lit, KINDS))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("strict", lambda s: s.kind == kind)).cast("long")

    found = find_personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc.doc_id",
        *(count(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)),
        F.sha2(written(F.col("strict")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("strict", "added"))).alias("spans"),
    )
