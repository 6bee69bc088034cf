"""Corpus operators against brute force, library results and exact round trips, on small rows made up here."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from msgsql.llm import (embedding_dedup, exact_dedup, language_model, line_quality, main_text, near_dedup, packing,
                        piece_dropout, token_counts, toxicity)
from msgsql.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
TEXT = " ".join(f"w{i * 7 % 97}" for i in range(60))
# Null, empty, blank, repeated, very long, near copies, and texts that tokenizers treat in their own ways.
TEXTS = [None, "", "  \n ", TEXT, TEXT.upper(), TEXT + " more", TEXT.replace("w7 ", "x ", 1), "one two", "one two", "word " * 30_000,
         "don't  stop, it's. <|endoftext|> É日本 ▁ x\t1,000!?\n\n'tis"]


def vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


@pytest.fixture(scope="module")
def docs(spark):
    # The last columns clash with names the operators use themselves.
    rows = [(i, t, "en", "s", None, 1, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, DOCS + ", id long, key string").repartition(3).cache()


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def table(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_token_counts(docs, empty):
    from tokenizers import Tokenizer

    path = vocabulary(token_counts.VOCABULARY)
    library, got = Tokenizer.from_file(path), table(token_counts.with_token_counts(docs, path))
    for i, t in enumerate(TEXTS):
        assert got[i]["n_tokens"] == len(library.encode(t or "", add_special_tokens=False).ids)
        assert got[i]["n_bytes"] == len((t or "").encode())
    assert token_counts.with_token_counts(empty, path).count() == 0


def test_token_counter_on_random_texts():
    from tokenizers import Tokenizer

    path = vocabulary(token_counts.VOCABULARY)
    library, counter, draw = Tokenizer.from_file(path), token_counts.TokenCounter(path), random.Random(1)
    texts = ["".join(draw.choices("aab  'stre  dlv\n\t1²é.,!日", k=draw.randint(0, 700))) for _ in range(400)]
    raw = [t.encode() for t in texts]
    got = counter.count(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    assert got.tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_token_counter_on_texts_without_boundaries():
    from tokenizers import Tokenizer

    path = vocabulary(token_counts.VOCABULARY)
    library, counter, draw = Tokenizer.from_file(path), token_counts.TokenCounter(path), random.Random(2)
    # One letter again and again keeps chunks out of step for good; the others soon fall into step.
    texts = ["a" * 5000, "x" + "a" * 9001, "b " + "a" * 3001 + "b" * 700, "the" * 4000, "=" * 4000 + "-" * 3000, "é" * 3000, "",
             "".join(draw.choices("ab", k=9000)), "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=9000)), " " * 5000 + "a"]
    for _ in range(3):
        draw.shuffle(texts)
        data = [t.encode() for t in texts]
        got = counter.count(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))
        assert got.tolist() == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_exact_copies(docs, empty):
    got = table(exact_dedup.exact_duplicates(docs))
    assert len(got) == len(TEXTS)
    assert {i: r["keep_id"] for i, r in got.items() if r["group_size"] > 1} == {0: 1, 1: 1, 3: 4, 4: 4, 7: 8, 8: 8}
    assert {i for i, r in got.items() if not r["kept"]} == {0, 3, 7}
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_cuckoo_index_inserts_deletes_and_grows():
    index, draw, live = exact_dedup.CuckooIndex(4), random.Random(2), {}
    for step in range(20_000):
        key = draw.randrange(5000).to_bytes(4, "big") * 8
        digest = zlib.crc32(key).to_bytes(4, "big") + key
        if digest in live:
            assert index.get(digest) == live.pop(digest) and index.delete(digest)
        else:
            assert index.get(digest) is None and not index.delete(digest)
            live[digest] = step
            index.insert(digest, step)
    assert dict(index.items()) == live and index.size == len(live) and index.buckets > 4


def brute_components(texts, width):
    sets = {}
    for i, t in texts.items():
        words = (t or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_near_copies(docs, empty, spark):
    draw = random.Random(3)
    texts = dict(enumerate(TEXTS[:9]))
    for i in range(9, 60):  # chains of copies, each a little further from the first
        words = texts[i - 1 if i % 9 else 3].split() or ["a"]
        for _ in range(draw.randint(0, 3)):
            words[draw.randrange(len(words))] = f"n{draw.randrange(999)}"
        texts[i] = " ".join(words)
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {i: (r["n_shingles"], r["component_id"]) for i, r in table(near_dedup.near_duplicates(rows, width=4)).items()}
    assert got == brute_components(texts, 4)
    assert near_dedup.near_duplicates(docs).count() == len(TEXTS)
    assert near_dedup.near_duplicates(empty).count() == 0


def test_near_copies_leave_unpaired_documents_in_place(spark):
    docs = spark.range(20_000).withColumn("text", F.lit("any"))
    ids = [0, 7, 19_999, *range(100, 200)]
    passed = {r.id for r in near_dedup.perhaps_among(docs, spark.createDataFrame([(i,) for i in [*ids, 7, -5]], "id long")).collect()}
    assert passed >= set(ids) and len(passed) < len(ids) + 20

    n = near_dedup.TUPLES
    rows = [(i, 5, [100 * i + k for k in range(n)], [-100 * i - k for k in range(n)]) for i in range(1, 5)]
    rows[2][2][4], rows[2][3][9] = rows[0][2][4], rows[0][3][9]  # the third shares a tuple of each collection with the first
    shared = near_dedup.shared_tuples(spark.createDataFrame(rows, "id long, n long, left array<long>, right array<long>"))
    assert {tuple(r) for r in shared.selectExpr("id", "n", "left[0]", "right[0]", "size(left) + size(right)").collect()} == {
        (i, 5, 104, -109, 2) for i in (1, 3)}


def test_pipeline_drops_copies_by_row(spark):
    near = TEXT + " more"
    rows = [(None, "alone"), (None, "alone too"), (1, "same"), (1, "same"), (2, "same"), (2, "other"), (3, TEXT), (3, near), (None, near), (4, "last")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    exact = corpus_pipeline.drop_copies(spark, docs, "").cache()
    assert exact.columns == docs.columns
    unique = {(None, "alone"), (None, "alone too"), (2, "same"), (2, "other"), (3, TEXT), (3, near), (4, "last")}
    assert exact.count() == len(unique) and {tuple(r) for r in exact.collect()} == unique
    left = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, exact, "").collect()]
    assert len(left) == 6 and set(left) < unique and len({t for _, t in left} & {TEXT, near}) == 1


def test_components(spark):
    draw = random.Random(4)
    links = [(draw.randrange(200), draw.randrange(200)) for _ in range(150)] + [(5, 5), (7, None), (1, 2), (1, 2)]
    label = {i: i for i in range(200)}
    for _ in label:
        for a, b in links:
            if b is not None:
                label[a] = label[b] = min(label[a], label[b])
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: c for i, c in label.items() if c != i}


def test_near_vectors(spark):
    draw = np.random.default_rng(5)
    base = draw.standard_normal((12, 16))
    vectors = [(base[i % 12] + draw.standard_normal(16) * (0.1 + i % 3 / 10)).tolist() for i in range(300)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    vectors += [vectors[0]] * 3 + odd
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, copies int")
    got = table(embedding_dedup.near_vectors(rows), "vec_id")
    x = np.array(vectors[:303])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.9
    assert sum(r["n_links"] for r in got.values()) >= 0.99 * (near.sum() - 303)
    assert all(got[i]["n_links"] <= near[i].sum() - 1 for i in range(303))
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in range(303, len(vectors)))
    assert embedding_dedup.near_vectors(rows.limit(0)).count() == 0


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_pieces(docs, empty, dropout):
    from sentencepiece import SentencePieceProcessor

    path = vocabulary(piece_dropout.VOCABULARY)
    pieces = piece_dropout.encode_pieces(docs, path, dropout).cache()
    got, library = table(pieces), SentencePieceProcessor(model_file=path)
    assert all(r["restored"] for r in got.values())
    assert [r["text"] for _, r in sorted(table(piece_dropout.decode_pieces(pieces, path)).items())] == [t or "" for t in TEXTS]
    same = [got[i]["ids"] == library.encode(t or "") for i, t in enumerate(TEXTS) if "▁" not in (t or "")]
    assert all(same) if not dropout else not all(same)
    other = table(piece_dropout.encode_pieces(docs, path, dropout, seed=2))
    assert (got[3]["ids"] != other[3]["ids"]) == bool(dropout)
    assert piece_dropout.encode_pieces(empty, path).count() == 0


def test_dropout_is_drawn_for_each_place_of_a_word():
    path = vocabulary(piece_dropout.VOCABULARY)
    word, n = b" international", 20_000
    encoder = piece_dropout.PieceEncoder(path, 0.1, 1)
    ids, again = encoder.encode([word[1:] + word * (n - 1), b"", word[1:] + word * (n - 1)])[::2]
    assert (ids == again).all()
    cuts = {}
    pieces = b"".join(encoder.bytes_of[i].replace(b" ", b"\n ") + b"|" for i in ids.tolist())
    for cut in pieces.split(b"\n")[1:]:
        cuts[cut] = cuts.get(cut, 0) + 1
    # The same word drawn candidate by candidate.
    draw, want = random.Random(10), {}
    for _ in range(n):
        skips = [i for i in range(60) if draw.random() < 0.1]
        found, _ = encoder.cut(b"\n".join([word, *(b"%d" % i for i in skips)]))
        cut = b"".join(encoder.bytes_of[i] + b"|" for i in found)
        want[cut] = want.get(cut, 0) + 1
    assert len(cuts) > 10
    assert all(abs(cuts.get(c, 0) - want.get(c, 0)) < 6 * (want.get(c, 0) + cuts.get(c, 0)) ** 0.5 + 1 for c in cuts | want)


def test_short_units_are_merged_side_by_side_as_if_one_by_one(monkeypatch):
    path = vocabulary(piece_dropout.VOCABULARY)
    encoder, draw = piece_dropout.PieceEncoder(path, 0.3, 1), random.Random(4)
    # Words made up for the test, some with characters of several bytes.
    words = ["".join(draw.choice("aeinrst" * 9 + "T.,7é") for _ in range(draw.randrange(1, 20))) for _ in range(3000)]
    one_by_one = []
    monkeypatch.setattr(encoder, "merge", lambda *args: one_by_one.append(args) or piece_dropout.PieceEncoder.merge(encoder, *args))
    encoder.encode([" ".join(words).encode(), "  two  spaces\n\nand lines ".encode() * 9])
    assert len(one_by_one) < 10
    cuts = [k for k in encoder.number if k != b"\n"]
    assert sum(b"\n" in k for k in cuts) > 3000
    for key in cuts:
        at = encoder.number[key]
        assert (encoder.ids_at(np.array([at])).tolist(), encoder.tries[at]) == encoder.cut(key)


def test_long_units_vary_too():
    path = vocabulary(piece_dropout.VOCABULARY)
    encoder, text = piece_dropout.PieceEncoder(path, 0.1, 1), b"international" * 40
    one, two = encoder.encode([text + b" " + text, text])
    assert encoder.decode(one) == text + b" " + text and encoder.decode(two) == text
    assert one[:len(two)].tolist() != two.tolist() and len(two) > len(piece_dropout.PieceEncoder(path, 0.0, 1).encode([text])[0])


def test_packing(docs, empty):
    from tokenizers import Tokenizer

    path = vocabulary(packing.VOCABULARY)
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, most=256, with_ids=True).collect()
    for i, t in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = [x for r in pieces for x in r["ids"]]
        assert ids == [*library.encode(t or "", add_special_tokens=False).ids, packing.END_TOKEN]
        assert all(r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and r["doc_tokens"] == len(ids) for r in pieces)
    for sequence in {r["sequence_id"] for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == end
            end += r["length"]
        assert end <= 256
    assert packing.pack_documents(empty, path).count() == 0


def test_pipeline_yields_token_ids(docs):
    vocabulary(packing.VOCABULARY)
    rows = corpus_pipeline.pack(docs.sparkSession, docs, "").collect()
    assert rows and all(len(r["ids"]) == r["length"] for r in rows)


def test_packing_patterns_place_every_length_once():
    draw = random.Random(6)
    histogram = {n: draw.randint(1, 50) for n in draw.sample(range(1, 257), 120)}
    patterns = packing.packing_patterns(histogram, 256)
    placed = {}
    for pattern, count in patterns:
        assert sum(pattern) <= 256
        for n in pattern:
            placed[n] = placed.get(n, 0) + count
    assert placed == histogram


def test_likelihood_against_brute_force(docs, empty):
    got = table(language_model.score_by_corpus(docs, docs.where("doc_id != 5")))
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in enumerate(TEXTS)}
    counts = {}
    for i, words in tokens.items():
        for w in words if i != 5 else ():
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for i, words in tokens.items():
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words)
        assert got[i]["base_score"] == pytest.approx(base)
        assert (got[i]["n_tokens"], got[i]["train_tokens"]) == (len(words), total)
        assert got[i]["n_known"] == sum(w in counts for w in words)
    assert got[5]["score"] > got[5]["base_score"]  # its pairs are those of its copies
    assert language_model.score_by_corpus(empty, empty).count() == 0
    assert language_model.score_by_corpus(docs, empty).count() == len(TEXTS)


def test_pointers():
    draw = np.random.default_rng(7)
    for high in (3, 1000, 10 ** 7):
        values = np.sort(draw.integers(0, high, 5000))
        assert (language_model.Pointers.of(values)[np.arange(5000)] == values).all()


def labelled(spark):
    draw = random.Random(8)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("al", "en", "ir", "ot", "un")]
    rows = []
    for i in range(900):
        text = "\n".join(" ".join(draw.choices(words, k=draw.randint(4, 12))) for _ in range(draw.randint(1, 8)))
        toxic, bad = i % 5 == 0, i % 4 == 0
        if toxic:  # made-up insults
            text += " " + " ".join(draw.choices(["zorkface", "blugbrain", "vexhead"], k=3))
        if bad:
            text = " ".join(w + "$$$" for w in text.split(" ")) if i % 8 else text.upper()
        rows.append((i, text, int(toxic), int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int").cache()


def test_toxicity_on_held_out_rows(spark, docs):
    rows = labelled(spark)
    known = rows.where("doc_id % 3 != 0").select("doc_id", F.col("toxic").alias("label"))
    everything = rows.select("doc_id", "text").union(docs.select(F.col("doc_id") + 10_000, "text"))
    got = table(toxicity.with_toxicity(everything, known))
    assert all((got[r["doc_id"]]["score"] >= toxicity.TOXIC) == bool(r["toxic"]) for r in rows.collect())
    assert all(got[10_000 + i]["score"] < toxicity.TOXIC for i in range(len(TEXTS)))
    assert toxicity.without_toxic(everything, known).where("doc_id < 10000").count() == rows.where("toxic = 0").count()


def test_nearest_examples_are_exact():
    draw = np.random.default_rng(9)
    terms = [sorted(draw.choice(40, draw.integers(0, 8), replace=False).tolist()) for _ in range(500)]
    times = [draw.integers(1, 5, len(t)).tolist() for t in terms]
    idf = draw.random(40) + 0.1
    index = toxicity.ExampleIndex(list(range(500)), draw.integers(0, 2, 500).tolist(), terms, times, idf)
    dense = np.zeros((500, 40))
    for i, (t, n) in enumerate(zip(terms, times, strict=True)):
        dense[i, t] = (1 + np.log(n)) * idf[t] if t else 0
    dense /= np.maximum(np.linalg.norm(dense, axis=1), 1e-9)[:, None]
    for i in range(0, 500, 7):
        best, cosines = index.nearest(np.array(terms[i], np.int64), np.array(times[i], np.int64))
        want = np.sort(dense @ dense[i])[::-1][:len(cosines)]
        assert cosines == pytest.approx(want)
        assert len(best) == min(toxicity.NEAREST, int((dense @ dense[i] > 0).sum()))


def test_quality_on_held_out_rows(spark, docs):
    rows = labelled(spark)
    field = line_quality.learn_quality(rows.where("doc_id % 3 != 0").withColumnRenamed("quality", "label"))
    got = table(line_quality.with_quality(rows, field))
    right = [(got[r["doc_id"]]["score"] >= 0.5) == bool(r["quality"]) for r in rows.collect()]
    assert np.mean(right) > 0.97
    assert all(0 <= r["score"] <= 1 for r in line_quality.with_quality(docs, field).collect())
    assert line_quality.without_bad(docs.limit(0), field).count() == 0


PAGE = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies.</div><div class="content"><h2>A &amp; B</h2><p>First  part<br>goes
on here with <b>many</b> words.<p>Er.<ul><li>one<li>two</ul></div><script>var x = "<p>no</p>";</script>
<section id="comments"><p>A reader says a great many words about all of this.</p></section><form>Mail</form><footer>c</footer>"""


ARTICLE = "<h1>Rivers</h1><p>Water runs down from the hills and gathers in the valley.</p><p>There it turns the old mill, day and night.</p>"
RIVERS = "Rivers\nWater runs down from the hills and gathers in the valley.\nThere it turns the old mill, day and night."


@pytest.mark.parametrize("start, end", [
    ('<div class="content-sidebar-wrap">', "</div>"), ('<div class="has-sidebar">', "</div>"), ('<form id="aspnetForm">', "</form>"),
    ('<div class="sidebar-right">', "</div>"), ('<form><div class="page has-comments">', "</div></form>"), ("<div>", "</div>")])
@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_wrappers_with_marked_names_keep_the_article(start, end, tag):
    beside = '<nav><a href="/">Home</a></nav><div class="sidebar"><p>Other things to read on this site, and there are a great many of them.</p></div>'
    page = f"<html><body>{start}{beside}<{tag}>{ARTICLE}</{tag}><div id='comments'><p>I like it.</p></div>{end}<footer>Imprint</footer></body></html>"
    assert main_text.main_text(page) == RIVERS


def test_main_text(spark):
    assert main_text.main_text(PAGE) == "A & B\nFirst part goes on here with many words.\nEr.\none\ntwo"
    rows = spark.createDataFrame([(1, PAGE, "x"), (2, None, "y"), (3, "", None), (4, "plain", "z")], "page_id long, html string, text string")
    got = table(main_text.extract_main_text(rows), "page_id")
    assert [got[i]["text"] for i in (2, 3, 4)] == ["", "", "plain"] and got[1]["n_chars"] == len(got[1]["text"])
