"""Secrets, filter interactions and source divergence against plain versions of what they compute."""

import hashlib
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from msgsql.llm import filter_audit, secrets, source_divergence

DOCS = "doc_id long, text string, lang string, source string"


def folder_of(spark, tmp_path, **tables):
    for name, rows in tables.items():
        rows.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def random_documents(seed: int, n: int):
    """Made-up texts with copies, capitals, symbols, few words and missing values."""
    dice, out = random.Random(seed), []
    words = [w + x for w in ("ba", "É", "zo", "Ka", "lu", "ﬁ") for x in ("", "r", "N", "ß", "dd")]
    for i in range(n):
        text = " ".join(dice.choices(words, k=dice.choice([0, 3, 150, 199, 200, 260]))) + dice.choice(["", "", "", "\n#", " 9|", "\x1cA B"])
        if i and dice.random() < 0.3:
            text = dice.choice(out)[1]
        out.append((i * 3, dice.choice([text, text, text, None, ""]) if i % 7 == 0 else text, dice.choice(["en", "de", None, ""]), dice.choice(["a", "b", "c", None])))
    return out


# --- secrets -----------------------------------------------------------------

# All identifiers and secrets here are made up for the tests.
ACCESS = "AKIA" + "Q7" * 8


def plain_base(text: str) -> list[tuple[int, int, str, int]]:
    label = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = [(m.start(), 0, "assign", m.end()) for m in label.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(found + [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_every_document_has_its_secrets(spark, tmp_path):
    texts = [None, "", "nothing here", "token=token: abcdefgh token=abc", "pässword 😀 PASSWORD = 'hunter2!' " + "ab12" * 6,
             f"{ACCESS} and AKIA123 {ACCESS}{ACCESS}", "secret:x api_key==abcde\napikey:'0123456789'", "0123456789abcdef" * 3000,
             "token=abcdef " * 3000, "x" * 100_000]
    dice = random.Random(3)
    bits = ["token", "=", ":", " ", "'", '"', "secret", "AKIA", "A9" * 8, "abc123", "é", "\n", "0f" * 12, "passwd", "z"]
    texts += ["".join(dice.choices(bits, k=40)) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "row") for i, t in enumerate(texts)], "doc_id long, text string, findings string")
    got = {r.doc_id: r for r in secrets.document_secrets(spark, folder_of(spark, tmp_path, documents=docs)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = plain_base(text or "")
        spelled = [f"{k}:{a}:{b}" for a, _, k, b in want]
        assert got[i].base_sha256 == hashlib.sha256(",".join(spelled).encode()).hexdigest(), text
        assert [got[i].n_assign, got[i].n_access, got[i].n_hex] == [sum(k == x for _, _, k, _ in want) for x in ("assign", "access", "hex")]
        assert set(spelled) <= set(got[i].spans.split(","))


def test_weak_parts_count_only_beside_their_complement(spark):
    login, phrase, service = "login: jo.doe", "pwd: sesame!", "https://api.example.com/v1"
    texts = {"alone": login, "no secret": f"{login} {service}", "both": f"{login}\n{phrase}", "far": login + " " * 300 + phrase,
             "service": f"{service} {phrase}", "strong": f"token = {'0f' * 12} for {login}", "edge": login + " " * 200 + phrase, "over": login + " " * 201 + phrase}
    docs = spark.createDataFrame(list(texts.items()), "name string, body string")
    found = {r["name"]: {secrets.KINDS[x.kind].name for x in r.findings} for r in secrets.find_secrets(docs, "name", "body").collect()}
    assert found == {"alone": set(), "no secret": set(), "both": {"login", "phrase"}, "far": set(), "service": {"phrase", "service"},
                     "strong": {"assign", "hex", "login"}, "edge": {"login", "phrase"}, "over": set()}


def test_secrets_of_rows_without_or_with_repeated_keys(spark):
    docs = spark.createDataFrame([(None, "token=abcdef"), (None, "x"), (1, "token=abcdef"), (1, "token=abcdef"), (1, None)], "doc_id long, text string")
    assert sorted(len(r.findings) for r in secrets.find_secrets(docs).collect()) == [0, 0, 1, 1, 1]
    assert secrets.find_secrets(docs.limit(0)).count() == 0


# --- filters -----------------------------------------------------------------

def plain_audit(docs: list, labels: dict) -> dict:
    rows, first = defaultdict(list), {}
    for key, text, _, source in sorted(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
                 "D": bool(re.search(r"[#$%&*|]", text)), "E": text in first}
        first.setdefault(text, key)
        rows[source or ""].append((fails, *labels.get(key, (0, 0))))
    out = {}
    for part, docs in rows.items():
        removed = Counter()
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if d[0][f]]
                left = [d for d in left if not d[0][f]]
                removed[f] += len(gone)
                alone = sum(d[0][f] and sum(d[0].values()) == 1 for d in docs)
                out[part, "".join(order), step] = [len(left), len(gone), sum(d[0][f] for d in docs) - len(gone), alone, sum(d[1] for d in gone), sum(d[2] for d in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(removed[order[step - 1]])
    return out


def test_all_orders_of_the_filters(spark, tmp_path):
    docs = random_documents(5, 150)
    labels = {i * 3: (i % 2, int(i % 5 == 0)) for i in range(0, 150, 2)}
    folder = folder_of(spark, tmp_path, documents=spark.createDataFrame(docs, DOCS), labels=spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int"))
    got = {(r[0], r[1], r[2]): list(r[3:]) for r in filter_audit.document_filter_audit(spark, folder).collect()}
    assert got == plain_audit(docs, labels)


def test_wide_counters_hold_more_documents_than_any_table(spark):
    many = 2**61
    counts = spark.createDataFrame([("x", 31, True, False, many), ("x", 0, True, True, many)], filter_audit.COUNTS)
    rows = filter_audit.interactions(counts).collect()
    assert len(rows) == 600 and {r.removed for r in rows if r.step == 1} == {many} and {r.removed for r in rows if r.step > 1} == {0}
    assert {r.kept for r in rows} == {many} and {r.toxic_lost for r in rows} == {0}


def test_filters_with_missing_keys_and_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, good boolean, toxic boolean")
    docs = spark.createDataFrame([(None, "a", "en", "s"), (None, "a", "en", "s"), (4, "a", "en", "s"), (4, "a", "en", "s")], DOCS)
    counts = filter_audit.mask_counts(docs, none).collect()
    assert {(r["mask"], r.documents) for r in counts} == {(1, 1), (17, 3)}
    assert filter_audit.interactions(filter_audit.mask_counts(docs.limit(0), none)).count() == 0


# --- divergence --------------------------------------------------------------

def plain_divergence(docs: list, least: int, top: int) -> set:
    times, seen, groups = defaultdict(Counter), defaultdict(Counter), set()
    for _, text, lang, source in docs:
        lang, source = lang or "", source or ""
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        times[lang, source].update(words)
        seen[lang].update(set(words))
        groups.add((lang, source))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in seen[lang].items() if n >= least]
        sources = sorted(s for x, s in groups if x == lang)

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p = {s: shares(times[lang, s]) for s in sources}
        q = shares(sum((times[lang, s] for s in sources), Counter()))
        for s in sources:
            far = [(-sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            own = [(-((p[s][t] - q[t]) ** 2 // (p[s][t] + q[t])), t.encode()) for t in kept if times[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(far)), ("term", sorted(own)[:top])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("digest_bits", [64, 3])  # with 3 bits, most terms share a digest
def test_divergence_of_sources(spark, digest_bits):
    docs = random_documents(8, 160) + [(1000, None, "fr", "a"), (1001, "1 2", "fr", "b")]
    frame = spark.createDataFrame(docs, DOCS).withColumnRenamed("doc_id", "rank")
    got = source_divergence.source_divergence(frame, least=5, top=4, digest_bits=digest_bits)
    assert {tuple(r) for r in got.collect()} == plain_divergence(docs, 5, 4)


def test_divergence_of_more_sources_than_are_compared_at_once(spark, monkeypatch):
    docs = [(i, f"common w{'abcdefgh'[i % 8]} " * (i % 5 + 1), "en", f"s{i % 23}") for i in range(200)]
    monkeypatch.setattr(source_divergence, "SOURCES", 5)
    monkeypatch.setattr(source_divergence, "HELD_TERMS", 7)
    got = source_divergence.source_divergence(spark.createDataFrame(docs, DOCS))
    assert {tuple(r) for r in got.collect()} == plain_divergence(docs, 10, 10)


def test_divergence_without_documents(spark, tmp_path):
    folder = folder_of(spark, tmp_path, documents=spark.createDataFrame([], DOCS))
    assert source_divergence.document_source_divergence(spark, folder).count() == 0
