"""Near-duplicate documents by MinHash with tensored banding.

Each document gets two small collections of MinHash tuples instead of one tuple per hash table. A table's key combines
one tuple of the first collection with one of the second, so ten and ten tuples serve a hundred tables. Documents that
share a key are candidates, and only their full sets of shingles decide on a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgsql.llm.blocks import text_blocks, use_small_batches
from msgsql.llm.components import connected_components, with_component
from msgsql.llm.words import mixed, word_hashes
from msgsql.session import run_dir, shared_dir
from msgsql.sources.tables import read_table

#: Tuples in each of the two collections, and hashes in a tuple: finds 99.8% of the pairs that share four fifths, and
#: practically all that share more.
TUPLES = 10
TUPLE_HASHES = 3
#: 64-bit numbers in a set's parity sketch.
PARITY = 16
#: Pairs whose full sets a task holds at once.
COMPARED = 256
#: 64-bit numbers in a row of a sketch of ids, and its rows: 2 MB, however many ids there are.
SKETCH_WORDS, SKETCH_ROWS = 64, 1 << 12
#: Links need this share of common shingles, in percent.
SIMILARITY = 80

_RANDOM = np.random.default_rng(20_240_229).integers(1, 1 << 63, 200, np.uint64) * np.uint64(2) + np.uint64(1)
FACTORS, PLACES = _RANDOM[:100], _RANDOM[100:]


def shingles(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where each text's begin. A text with fewer words has one run of all."""
    words, first = word_hashes(data, offsets)
    sizes = np.diff(first)
    runs = np.where(sizes >= width, sizes - width + 1, np.minimum(sizes, 1))
    begins = np.concatenate([[0], np.cumsum(runs)])
    at = np.repeat(first[:-1] - begins[:-1], runs) + np.arange(begins[-1])
    spare = np.concatenate([words, np.zeros(width, np.uint64)])
    left = np.repeat(first[1:], runs) - at  # words from here to the text's end
    total = np.zeros(len(at), np.uint64)
    for i in range(width):
        total += np.where(left > i, spare[at + i] * PLACES[i], np.uint64(i + 1))
    return mixed(total), begins


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Sorted distinct shingles of each text."""
    out = []
    for _, data, offsets in text_blocks(pa.RecordBatch.from_arrays([texts], ["text"])):
        found, first = shingles(data, offsets, width)
        out += [np.unique(found[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
    return out


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """Of columns ``id`` and ``text``: ``id``, ``n_shingles``, a 128-bit name of the set, both collections and a parity sketch.

    The sketch has a bit for each of 1024 groups of shingles: whether the set has an odd number of them. Two sets differ
    in at least as many shingles as their sketches differ in bits.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        half = TUPLES * TUPLE_HASHES
        for batch in batches:
            for rows, data, offsets in text_blocks(batch):
                found, first = shingles(data, offsets, width)
                n = len(first) - 1
                sizes, names, odd = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64), np.zeros((n, 64 * PARITY), np.uint8)
                for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                    one = np.unique(found[a:b])
                    sizes[i], names[i] = len(one), (one.sum(dtype=np.uint64), mixed(one).sum(dtype=np.uint64))
                    odd[i] = np.bincount((one % np.uint64(64 * PARITY)).astype(np.int64), minlength=64 * PARITY) & 1
                some = np.flatnonzero(sizes)
                lowest = np.zeros((2 * half, n), np.uint64)
                if len(some):
                    for k in range(2 * half):
                        lowest[k, some] = np.minimum.reduceat(found * FACTORS[k], first[some])
                tuples = np.zeros((2 * TUPLES, n), np.uint64)
                for t in range(2 * TUPLES):
                    for k in range(TUPLE_HASHES):
                        tuples[t] += lowest[t * TUPLE_HASHES + k] * PLACES[k]
                    tuples[t] = mixed(tuples[t] + np.uint64(t))
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(part).ravel().view(np.int64)), part.shape[1]).cast(pa.list_(pa.int64()))
                         for part in (tuples[:TUPLES].T, tuples[TUPLES:].T, np.packbits(odd, axis=1).view(np.int64))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[rows], pa.array(sizes), *(pa.array(c.copy().view(np.int64)) for c in names.T), *lists],
                    ["id", "n_shingles", "name_1", "name_2", "left", "right", "parity"])

    return docs.mapInArrow(sign, "id long, n_shingles long, name_1 long, name_2 long, left array<long>, right array<long>, parity array<long>")


def perhaps_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``id`` is in ``ids``, and some others.

    It goes before a join that a few documents pass, so that the texts of most others stay where they are. Each id sets
    one bit of a sketch, and the sketch goes to all tasks. With very many ids more documents pass, but never too few.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(64 * SKETCH_WORDS * SKETCH_ROWS))
    row, word, bit = (F.floor(place / (64 * SKETCH_WORDS)), F.floor(place / 64) % SKETCH_WORDS, (place % 64).cast("int"))
    words = ids.select(row.alias("row"), word.cast("int").alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits"))
    words = words.groupBy("row", "word").agg(F.bit_or("bits").alias("bits")).groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bits"))
    sketch = words.select("row", F.transform(F.sequence(F.lit(0), F.lit(SKETCH_WORDS - 1)), lambda i: F.coalesce(F.try_element_at("bits", i), F.lit(0).cast("long"))).alias("bits"))
    is_set = F.call_function("getbit", F.get("bits", word.cast("int")), bit) == 1
    return docs.join(F.broadcast(sketch), (row == F.col("row")) & is_set, "left_semi")


def similar(pairs: DataFrame, docs: DataFrame, width: int, similarity: int) -> DataFrame:
    """Of pairs ``a``, ``b``: with ``linked``, whether the full sets of both texts are similar enough."""
    pairs = pairs.checkpoint()
    docs = perhaps_among(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, COMPARED) for b in batches for i in range(0, len(b), COMPARED)):
            texts = batch.column(2), batch.column(3)
            linked = []
            for one, two in zip(*(shingle_sets(t, width) for t in texts), strict=True):
                small, large = sorted((one, two), key=len)
                common = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
                linked.append(100 * common >= similarity * (len(one) + len(two) - common))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(linked, pa.bool_())], ["a", "b", "linked"])

    with_b = pairs.join(docs.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    both = with_b.join(docs.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long, linked boolean")


def shared_tuples(sets: DataFrame) -> DataFrame:
    """Of ``sets``: ``id``, ``n`` and, of both collections, the tuples that other documents have too.

    Two documents share a table's key only if they share both of its tuples. Most tuples are unique, so far fewer keys
    are left to make and move than all combinations.
    """
    tuples = sets.select("id", "n", F.posexplode(F.concat("left", "right")).alias("at", "tuple"))
    # A tuple may be in a large share of all documents: it is summed up before the shuffle, and the table of shared ones
    # lets Spark split the join.
    shared = tuples.groupBy("tuple").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("tuple")
    found = tuples.join(stored(shared, "tuples"), "tuple")
    sides = {"left": F.col("at") < TUPLES, "right": F.col("at") >= TUPLES}
    return found.groupBy("id", "n").agg(*(F.collect_set(F.when(side, F.col("tuple"))).alias(name) for name, side in sides.items()))


def near_duplicates(docs: DataFrame, width: int = 5, similarity: int = SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``kept`` of every row.

    Words are parted by ASCII white space, and A-Z counts as a-z. Two documents are linked when their sets of
    ``width``-word shingles have at least ``similarity`` percent in common, and documents that links connect form a
    component, named by its smallest key; that document is kept. Null texts and texts without words have no
    shingles and no links. Keys must be whole numbers; rows that repeat one are equal parts of its component.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    use_small_batches(spark)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(signatures(docs, width), "signatures")
    # One document stands for all with the same set.
    sets = signed.where("n_shingles > 0").groupBy("name_1", "name_2").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n"), *(F.first(c).alias(c) for c in ("left", "right", "parity")))
    keys = stored(shared_tuples(sets), "shared").select("id", "n", F.explode("left").alias("x"), "right").select("id", "n", "x", F.explode("right").alias("y"))
    keys = keys.select("id", "n", F.xxhash64("x", "y").alias("bucket"))
    # A bucket may hold a large share of all documents: it is summed up before the shuffle, and the table of buckets lets
    # Spark split the join.
    buckets = keys.groupBy("bucket").agg(F.min("id").alias("center"), F.max("id").alias("last"), F.min_by("n", "id").alias("center_n"))
    buckets = stored(buckets.where("center < last").drop("last"), "buckets")
    members = stored(keys.join(buckets, "bucket"), "members")

    def alike_in_size(a: str, b: str):
        return (100 * F.least(a, b) >= similarity * F.greatest(a, b))

    # First each document against the first of its bucket.
    pairs = members.where((F.col("id") > F.col("center")) & alike_in_size("n", "center_n")).select(F.col("center").alias("a"), F.col("id").alias("b")).distinct()
    tested = similar(pairs, docs, width, similarity).checkpoint()
    links = tested.where("linked").select("a", "b")
    parts = connected_components(links)
    # Where that failed, the document may still be linked with others there: all that aren't in its component yet, but for
    # those whose parity sketches already differ in more bits than linked sets may differ in shingles.
    placed = with_component(members.select("bucket", "id", "n"), parts, "id")
    apart = members.where(F.col("id") > F.col("center")).select("id", F.col("center").alias("to")).distinct()
    apart = with_component(apart, parts, "id").join(parts.select(F.col("id").alias("to"), F.col("component").alias("there")), "to", "left")
    apart = apart.where(F.col("component") != F.coalesce("there", "to")).select("id").distinct()
    parts_of = {"odd": ("parity", PARITY), "left": ("left", TUPLES), "right": ("right", TUPLES)}
    placed = placed.join(sets.select("id", *(F.col(c)[i].alias(f"{name}_{i}") for name, (c, n) in parts_of.items() for i in range(n))), "id")
    open_rows = placed.join(apart, "id", "left_semi")
    open_rows = open_rows.select(*(F.col(c).alias(f"{c}_2") for c in open_rows.columns))
    differ = reduce(add, (F.bit_count(F.col(f"odd_{i}").bitwiseXOR(F.col(f"odd_{i}_2"))) for i in range(PARITY)))
    near = (100 + similarity) * differ <= (100 - similarity) * (F.col("n") + F.col("n_2"))
    # Of all the buckets that two documents share, only that of their first common tuples pairs them.
    common = [F.coalesce(*(F.when(F.col(f"{side}_{i}") == F.col(f"{side}_{i}_2"), F.col(f"{side}_{i}")) for i in range(TUPLES))) for side in ("left", "right")]
    once = F.col("bucket") == F.xxhash64(*common)
    rest = placed.join(open_rows, (F.col("bucket") == F.col("bucket_2")) & (F.col("component") != F.col("component_2")) & alike_in_size("n", "n_2") & near & once)
    rest = rest.select(F.least("id", "id_2").alias("a"), F.greatest("id", "id_2").alias("b")).distinct().join(tested, ["a", "b"], "left_anti")
    more = similar(rest, docs, width, similarity).where("linked").select("a", "b").checkpoint()
    components = connected_components(parts.select("id", "component").union(more))
    sets = with_component(sets.select("name_1", "name_2", "id"), components, "id").drop("id")
    found = signed.select("id", "n_shingles", "name_1", "name_2").join(sets, ["name_1", "name_2"], "left")
    # Documents without words would share a name, but have no component.
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return found.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept"))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows as a table in the shared folder, so that they aren't computed again."""
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents, on four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), width=4)
