"""The queries over a folder of tables: their columns, who is held out, and tables that teach nothing."""

import random
import zlib

import pytest

from msgsql.llm import language_model, line_quality, main_text, packing, token_counts, toxicity

DOCS = "doc_id long, text string, lang string, source string"
LABELS = "doc_id long, quality int, toxic int"


@pytest.fixture
def folder(spark, tmp_path):
    def write(docs, labels):
        spark.createDataFrame(docs, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
        spark.createDataFrame(labels, LABELS).write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)
    return write


def held_out(key):
    return zlib.crc32(str(key).encode()) % 3 == 1


# Made up for the tests: bad documents are lines of symbols, toxic ones hold an invented insult.
GOOD = "A plain line of words.\nAnd one more of them."


def text_of(i):
    dice = random.Random(i)
    words = [f"w{dice.randrange(200)}" for _ in range(30)]
    if i % 5 == 0:
        words[dice.randrange(30)] = "grobnak"
    return "\n".join(" ".join([*words[k:k + 10], "### $$$ %%% ###" if i % 2 else "too"]) for k in (0, 10, 20))


def test_scores_of_labelled_documents(spark, folder):
    docs = [(i, text_of(i), "en", "s") for i in range(300)] + [(1000, None, None, None), (1001, "", "en", "s")]
    path = folder(docs, [(i, 1 - i % 2, int(i % 5 == 0)) for i in range(300)] + [(3, 1, 0), (7777, 0, 1), (None, 1, 1)])
    for query, threshold, truth in ((line_quality.document_quality, 0.5, lambda i: 1 - i % 2), (toxicity.document_toxicity, 0.7, lambda i: int(i % 5 == 0))):
        got = query(spark, path)
        assert got.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
        rows = {r.doc_id: r for r in got.collect()}
        assert len(rows) == len(docs)
        for i, r in rows.items():
            assert r.held_out == held_out(i) and 0 <= r.score <= 1 and r.predicted == int(r.score >= threshold)
            assert i >= 1000 or r.predicted == truth(i)


@pytest.mark.parametrize("labels", [[], [(i, 1, 1) for i in range(9)], [(i, 0, 0) for i in range(9)]])
def test_labels_of_one_kind_teach_nothing(spark, folder, labels):
    path = folder([(i, f"{GOOD} {i}", "en", "s") for i in range(9)], labels)
    for query in (line_quality.document_quality, toxicity.document_toxicity):
        assert {r.score for r in query(spark, path).collect()} == {0.5}


def test_no_documents(spark, folder):
    path = folder([], [(1, 1, 0)])
    assert line_quality.document_quality(spark, path).count() == toxicity.document_toxicity(spark, path).count() == 0


def test_marginals_equal_a_sum_over_all_labellings():
    import itertools

    import numpy as np

    dice = np.random.default_rng(4)
    field = line_quality.LineField(np.sort(dice.normal(size=(8, 11))), dice.normal(size=3 * 8 * 12 + 1), dice.normal(size=(2, 2)))
    lines, first = dice.normal(size=(9, 8)), np.array([0, 4, 5, 9])
    active = field.around(field.ranges(lines, field.edges), first)
    good, _ = field.marginals(active, first)
    drive = field.weights[active].sum(1)
    for a, b in zip(first, first[1:]):
        weights = {y: np.exp(sum((1 if v else -1) * d / 2 for v, d in zip(y, drive[a:b])) + sum(field.moves[u, v] for u, v in zip(y, y[1:]))) for y in itertools.product((0, 1), repeat=int(b - a))}
        for i in range(b - a):
            assert good[a + i] == pytest.approx(sum(w for y, w in weights.items() if y[i]) / sum(weights.values()))


def test_token_counts_say_what_is_over_the_limit(spark, folder):
    import os

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    got = token_counts.document_token_counts(spark, folder([(1, "a " * 1023 + "a", "en", "s"), (2, "a " * 1024 + "a", "en", "s"), (3, None, None, None)], []))
    assert got.columns[:4] == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in got.collect()} == {1: (2047, 1024, False), 2: (2049, 1025, True), 3: (0, 0, False)}


PROSE = "A sentence of some length that says what was found, and how it was found. " * 3


@pytest.mark.parametrize("wrap", ["<article>{}</article>", "<main>{}</main>", '<div class="post">{}</div>'])
def test_sections_named_by_their_topic_stay(wrap):
    parts = [f"<p>{PROSE}</p>", f'<section id="discussion"><p>One {PROSE}</p></section>', f'<section id="related-work"><p>Two {PROSE}</p></section>',
             f'<h2 id="search">Search</h2><p>{PROSE}</p><h2 id="notices">Notices</h2>', f'<div class="side-by-side"><p>Three {PROSE}</p></div>']
    around = ['<div id="comments"><p>Nice {}</p></div>'.format(PROSE), f'<div class="ad"><p>Buy {PROSE}</p></div>', f'<div class="sidebar"><p>Old {PROSE}</p></div>',
              '<div class="related">' + '<a href="x">Another article to read</a>' * 5 + "</div>", '<div id="search"><b>Find</b></div>']
    page = "<html><body><nav><a>Home</a></nav>" + wrap.format("".join(parts + around)) + "<footer>Imprint</footer></body></html>"
    text = main_text.main_text(page)
    for kept in ("One A", "Two A", "Three A", "Search", "Notices"):
        assert kept in text
    for gone in ("Nice", "Buy", "Old", "Another", "Find", "Home", "Imprint"):
        assert gone not in text


def test_special_strings_in_capitals_are_tokenized_as_the_library_does():
    import os

    from tokenizers import Tokenizer

    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    library, mine = Tokenizer.from_file(path), packing.word_tokenizer(path)
    for text in ("<|ENDOFTEXT|>", "a <|endoftext|> b", "X<|StartOfText|>,", "A, b!", "<|", ""):
        assert mine.ids(text.encode()).tolist() == library.encode(text, add_special_tokens=False).ids


def test_probabilities_of_all_texts_add_up_to_one(spark):
    import itertools

    # Every share after a word is a power of two, so stored probabilities are exact.
    training = spark.createDataFrame([(i, t) for i, t in enumerate(["x", "x y", "y", "y"])], "doc_id long, text string")
    texts = [" ".join(t) for n in range(7) for t in itertools.product(("x", "y", "unseen"), repeat=n)]
    scored = language_model.score_by_corpus(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), training).collect()
    by_length = [sum(10 ** r.score for r in scored if r.n_tokens == n) for n in range(1, 8)]
    left = by_length[-1] * by_length[-1] / (by_length[-2] - by_length[-1])  # longer texts go on at the same rate
    assert sum(by_length) + left == pytest.approx(1, abs=0.002)
