"""Secrets in texts, by linking the parts of a credential.

Some parts give themselves away: labelled secrets, access identifiers of a known form and long hexadecimal keys. Weak
candidates, such as a login, a random-looking word or the address of a service, are common in clean texts. They are
reported only where a complementary part stands close by, found by an interval join within the document. All of it runs
on built-in SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgsql.llm.near_dedup import stored
from msgsql.sources.tables import read_table

IDENTIFIER, SECRET, ENDPOINT = "identifier", "secret", "endpoint"
#: Complementary parts of a credential lie at most so many characters apart.
REACH = 200


@dataclass(frozen=True)
class Kind:
    """A kind of credential part. A match counts if its ``group`` has at least ``least`` characters.

    ``hints`` are texts of which each match holds at least one: texts without them aren't searched.
    """

    name: str
    role: str
    pattern: str
    weak: bool = False
    least: int = 0
    group: int = 0
    hints: tuple[str, ...] = ()


KINDS = (
    Kind("assign", SECRET, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", least=6, group=2, hints=(":", "=")),
    Kind("access", IDENTIFIER, r"AKIA[A-Z0-9]+", least=20, hints=("AKIA",)),
    Kind("hex", SECRET, r"[0-9a-f]{24,}"),
    Kind("login", IDENTIFIER, r"""(?i)(?:\b(?:user(?:_?name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[\w.@+-]+|[a-z0-9][\w.+-]*@[\w-]+\.[\w.-]+)""", weak=True, hints=(":", "=", "@")),
    Kind("phrase", SECRET, r"""(?i)\b(?:pwd|pass(?:phrase|code)?|auth|bearer|private_?key)["']?\x20*[:=]\x20*["']?[^\s"']{4,}""", weak=True, hints=(":", "=")),
    Kind("random", SECRET, r"\b(?=[A-Za-z_/+-]*[0-9])(?=[0-9a-z_/+-]*[A-Z])(?=[0-9A-Z_/+-]*[a-z])[A-Za-z0-9_/+-]{20,}", weak=True),
    Kind("service", ENDPOINT, r"""(?i)(?:\b[a-z][a-z0-9+.-]{1,20}://[^\s"'<>]+|\b(?:host|server|endpoint)["']?\x20*[:=]\x20*["']?[\w.:-]+)""", weak=True, hints=(":", "=")),
)


def matches(text: Column, kind: Kind) -> Column:
    """A list of the kind's matches in order: number, characters since the last match, length, and whether it counts."""

    def found(gaps: Column) -> Column:
        texts = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
        part = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(kind.group)) if kind.group else texts
        lengths = F.arrays_zip(F.transform(texts, F.char_length).alias("length"), F.transform(part, F.char_length).alias("part"))
        return F.transform(lengths, lambda x, i: F.struct(i.alias("i"), F.char_length(gaps[i]).alias("gap"), x["length"].alias("length"), (x["part"] >= kind.least).alias("counts")))

    none = F.lit(None).cast("array<struct<i: int, gap: int, length: int, counts: boolean>>")
    # What lies between the matches gives their places; most texts have one piece and need no second search.
    pieces = F.split(text, kind.pattern, -1)
    searched = F.transform(F.array(pieces), lambda gaps: F.when(F.size(gaps) > 1, found(gaps)))[0]
    if not kind.hints:
        return F.coalesce(searched, none)
    hinted = F.lit(False)
    for hint in kind.hints:
        hinted = hinted | F.contains(text, F.lit(hint))
    return F.when(hinted, searched).otherwise(none)


def credential_parts(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``row``, ``key`` and the ``parts`` of every row: candidates of all kinds, by kind, number and distance."""
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = rows.select("key", *(matches(F.col("text"), k).alias(f"k{i}") for i, k in enumerate(KINDS)))

    def of_kind(i: int) -> Column:
        parts = F.transform(f"k{i}", lambda x: F.struct(F.lit(i).alias("kind"), *(x[c].alias(c) for c in ("i", "gap", "length", "counts"))))
        return F.coalesce(parts, F.array())

    parts = F.flatten(F.array(*map(of_kind, range(len(KINDS)))))
    return stored(found.select(F.monotonically_increasing_id().alias("row"), "key", parts.alias("parts")), "credential-parts")


def linked(spans: DataFrame, reach: int) -> DataFrame:
    """The weak candidates with a complementary part within reach, but for those that overlap a strong part.

    Parts are dealt into bins by place, so a document meets in one task only where it is dense with them.
    """
    width = 4 * reach + 100
    role = F.element_at(F.array(*(F.lit(k.role) for k in KINDS)), F.col("kind") + 1)
    weak = F.element_at(F.array(*(F.lit(k.weak) for k in KINDS)), F.col("kind") + 1)
    spans = spans.select("row", "kind", "start", "end", role.alias("role"), weak.alias("weak"))

    def binned(rows: DataFrame, before: int) -> DataFrame:
        first, last = F.floor((F.col("start") - before) / width), F.floor((F.col("end") + before) / width)
        return rows.withColumn("bin", F.explode(F.sequence(first, last)))

    others = binned(spans, 0).select("row", "bin", *(F.col(c).alias(f"{c}_2") for c in ("start", "end", "role", "weak")))
    near = binned(spans.where("weak"), reach).join(others, ["row", "bin"]).where((F.col("start_2") <= F.col("end") + reach) & (F.col("end_2") >= F.col("start") - reach))
    complement = (F.col("role") != F.col("role_2")) & ((F.col("role") == SECRET) | (F.col("role_2") == SECRET))
    overlap = ~F.col("weak_2") & (F.col("start_2") < F.col("end")) & (F.col("end_2") > F.col("start"))
    seen = near.groupBy("row", "kind", "start", "end").agg(F.bool_or(complement).alias("linked"), F.bool_or(overlap).alias("known"))
    return seen.where("linked and not known").select("row", "kind", "start", "end")


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", reach: int = REACH) -> DataFrame:
    """``key`` and ``findings`` of every row: kind (a place in ``KINDS``), start and end (in code points, exclusive).

    Findings are in order of start, then kind. Strong parts always count. A weak one counts if a complementary part lies
    at most ``reach`` characters away: for a secret an identifier or a service, for those a secret. Null and empty texts
    have none. Rows that repeat a key, or have none, are searched on their own.
    """
    rows = credential_parts(docs, key, text)
    parts = rows.where(F.size("parts") > 0).select("row", F.inline("parts"))
    # A match ends after all that came before it.
    end = F.sum((F.col("gap") + F.col("length")).cast("long")).over(Window.partitionBy("row", "kind").orderBy("i"))
    spans = parts.withColumn("end", end).where("counts").select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end")
    spans = stored(spans, "credential-spans")
    strong = spans.where(F.col("kind").isin([i for i, k in enumerate(KINDS) if not k.weak]))
    findings = strong.union(linked(spans, reach)).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("findings"))
    none = F.array().cast("array<struct<start: bigint, kind: int, end: bigint>>")
    found = rows.where(F.size("parts") > 0).select("row", "key").join(findings, "row", "left").select("key", F.coalesce("findings", none).alias("findings"))
    return rows.where(F.size("parts") == 0).select("key", none.alias("findings")).union(found).withColumnRenamed("key", key)


def spelled(findings: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(k.name) for k in KINDS))
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"].cast("string"), x["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, with the number of labelled secrets, access identifiers and hexadecimal keys."""
    found = find_secrets(read_table(spark, folder, "documents"))
    strong = [i for i, k in enumerate(KINDS) if not k.weak]
    base = F.filter("findings", lambda x: x["kind"].isin(strong))

    def number(i: int) -> Column:
        return F.size(F.filter("findings", lambda x: x["kind"] == i)).cast("long").alias(f"n_{KINDS[i].name}")

    return found.select("doc_id", *map(number, strong), F.sha2(spelled(base), 256).alias("base_sha256"), spelled(F.col("findings")).alias("spans"))
