"""Personal data in texts: well-formed identifiers, and others that stand where such identifiers usually stand.

Emails, IPv4 addresses, card numbers and phone numbers in their usual form are found by rule. These seeds teach the rest:

1. The words around a seed are its patterns ("call me at _", "mail: _"). Runs that hold digits or an at sign, but fit no rule,
   are candidates and have patterns too. Patterns and the identifiers they surround form a graph.
2. A pattern's confidence in a kind is the confidence of its identifiers in that kind, summed, over their number plus
   `DOUBT`. So it needs several different seeds and few other things in the same place; copies of a text add nothing.
3. A candidate's confidence is that of at least one of its confident patterns being right.
4. Candidates above the threshold join the seeds, patterns are scored again, and so on, until nothing new is accepted.

All occurrences of an accepted candidate are then reported beside the seeds, with the kind it was accepted for. A candidate
with an at sign ("@", "(at)", "[at]") can only be an email, one with `MIN_DIGITS` digits only one of the other kinds.

Null and empty texts have no spans; repeated rows are each reported. Offsets count code points, and an end is exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tributary.llm.common import stored, table, text_slices

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
DOUBT = 2.0
#: Least confidence of a pattern that counts, and of a candidate that is accepted.
MIN_PATTERN = 0.6
MIN_CANDIDATE = 0.8
MAX_ROUNDS = 5
MIN_DIGITS = 5
#: Characters on each side of an identifier in which its neighbouring words are looked for.
NEIGHBOURHOOD = 60

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
#: Up to four numbers: what has fewer is dropped later, so that no digit is looked at twice.
DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
INTERNATIONAL = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Neighbouring runs without white space that all hold a digit or an at sign.
RUN = r"[^\s0-9@\[(]*+(?:[\[(](?!at[\])])[^\s0-9@\[(]*+)*+(?:[0-9@]|[\[(]at[\])])\S*+"
CANDIDATE = re.compile(rf"(?<!\S){RUN}(?: {RUN})*+")
AT_SIGN = re.compile(r"@|[\[(]at[\])]")
WORD = re.compile(r"[^\W\d_]+|[:=#/]")
EDGES = ".,;:!?\"'<>"


def _luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Runs of local-part characters, an at sign and a domain; each at sign looks back no further than the one before."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def well_formed(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all identifiers in their usual form, by kind and place."""
    found = [(EMAIL, *span) for span in _emails(text)]
    for m in DOTTED_NUMBERS.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if len(parts) == 4 and all(len(part) < 4 and int(part or 0) < 256 for part in parts):
            found.append((IP, *m.span()))
    for m in DIGIT_GROUPS.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((CARD, *m.span()))
    for m in INTERNATIONAL.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((PHONE, *m.span()))
    return found


def candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Runs that hold an at sign or enough digits and don't touch a span of `taken`."""
    spans = sorted((start, end) for _, start, end in taken)
    next_span = 0
    for m in CANDIDATE.finditer(text):
        start = m.end() - len(m[0].lstrip(EDGES))
        end = m.start() + len(m[0].rstrip(EDGES))
        while next_span < len(spans) and spans[next_span][1] <= start:
            next_span += 1
        if next_span < len(spans) and spans[next_span][0] < end or start >= end:
            continue
        if AT_SIGN.search(text, start, end) or sum(map(str.isdigit, text[start:end])) >= MIN_DIGITS:
            yield start, end


def patterns(text: str, start: int, end: int) -> list[str]:
    """The word before, the two words before, and the words on both sides."""
    before = WORD.findall(text[max(0, start - NEIGHBOURHOOD) : start].lower())[-2:]
    after = WORD.findall(text[end : end + NEIGHBOURHOOD].lower())[:1]
    found = [f"{before[-1]} _"] if before else []
    if len(before) == 2:
        found.append(" ".join([*before, "_"]))
    return [*found, " ".join([before[-1], "_", *after])] if before and after else found


SPANS = "spans array<struct<kind:int,start:int,end:int,content:string,patterns:array<string>>>"

SPAN_TYPE = pa.list_(pa.struct([
    ("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("content", pa.string()), ("patterns", pa.list_(pa.string())),
]))


def _scan(docs: DataFrame, key: str, text: str) -> DataFrame:
    """All seeds and candidates (kind null) of every row, with their patterns."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            rows = []
            for value in part.column("text").to_pylist():
                value = value or ""
                seeds = well_formed(value)
                spans = [*seeds, *((None, *span) for span in candidates(value, seeds))]
                rows.append([
                    {"kind": kind, "start": start, "end": end, "content": value[start:end].lower(), "patterns": patterns(value, start, end)}
                    for kind, start, end in spans
                ])
            yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(rows, SPAN_TYPE)], names=["key", "spans"])

    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return narrow.mapInArrow(scan, StructType([*narrow.select("key").schema, *StructType.fromDDL(SPANS)]))


def discover(spans: DataFrame) -> DataFrame:
    """content and kind of the candidates that confident patterns surround, from spans with `kind`, `content` and `patterns`."""
    links = stored(spans.select("kind", "content", F.explode("patterns").alias("pattern")).distinct(), "identifier-patterns")
    sizes = links.groupBy("pattern").agg(F.count_distinct("content").alias("size"))
    seeds = links.where("kind is not null").withColumn("confidence", F.lit(1.0))
    unknown = links.where("kind is null").drop("kind")
    is_email = F.col("content").rlike(AT_SIGN.pattern)
    accepted, known = None, 0
    for _ in range(MAX_ROUNDS):
        believed = seeds if accepted is None else seeds.unionByName(unknown.join(accepted, "content"))
        sums = believed.groupBy("pattern", "kind").agg(F.sum("confidence").alias("sum")).where(F.col("sum") >= MIN_PATTERN * DOUBT / (1 - MIN_PATTERN))
        confident = sums.join(sizes, "pattern").withColumn("trust", F.col("sum") / (F.col("size") + DOUBT)).where(F.col("trust") >= MIN_PATTERN)
        scored = unknown.join(confident, "pattern").where((F.col("kind") == EMAIL) == is_email).groupBy("content", "kind").agg(
            (1 - F.exp(F.sum(F.log1p(-F.col("trust"))))).alias("confidence"))
        best = F.max(F.struct("confidence", (-F.col("kind")).alias("order"))).alias("best")
        accepted = stored(scored.where(F.col("confidence") >= MIN_CANDIDATE).groupBy("content").agg(best).select(
            "content", (-F.col("best.order")).alias("kind"), "best.confidence"), "identifiers")
        before, known = known, accepted.count()
        if known == before:
            break
    return accepted.select("content", "kind")


def _digest(spans: Column) -> Column:
    """kind:start:end of all spans, by kind and place, with commas between them."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s.kind), s.start, s.end)), ",")


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key`, `seeds` and `found` of every row: (kind, start, end) by rule, and those discovered by their surroundings."""
    scanned = stored(_scan(docs, key, text).withColumn("row", F.monotonically_increasing_id()), "identifier-spans")
    each = scanned.select("row", F.explode("spans").alias("s")).select("row", "s.*")
    place = F.struct("kind", "start", "end")
    found = each.where("kind is null").drop("kind").join(discover(each), "content").groupBy("row").agg(F.collect_list(place).alias("found"))
    seeds = F.transform(F.filter("spans", lambda s: s.kind.isNotNull()), lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end")))
    return scanned.select("row", F.col("key").alias(key), seeds.alias("seeds")).join(found, "row", "left").select(
        key, "seeds", F.coalesce("found", F.filter("seeds", lambda s: F.lit(False))).alias("found"))


def run_document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Seeds by kind, a digest of their places, and the places of all personal data in every document."""
    found = find_personal_data(table(spark, base, "documents"))
    counts = [F.size(F.expr(f"filter(seeds, s -> s.kind = {kind})")).cast("long").alias(f"n_{name}") for kind, name in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(_digest(F.col("seeds")), 256).alias("base_sha256"), _digest(F.concat("seeds", "found")).alias("spans"))
