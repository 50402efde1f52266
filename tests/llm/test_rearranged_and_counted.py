"""Fill-in-the-middle, exact duplicates and vocabulary differences against plain Python on small rows made up for the tests."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stockpulse.llm import exact_duplicates, fill_in_middle, language_model, source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n string, fp string, keep_id string, output string, value double"
PROSE = "the quick brown fox jumps over one lazy dog while seven other animals watch from a distant green hill today"
TEXTS = [PROSE, PROSE, PROSE + " again", None, "", "  \n\t ", "a", "é 日本 ☃ ﬁ  z ", "L1\nL1\nL2\n" + PROSE, "has <S> in it", "\x00zero", "x" * 3000 + "日" * 700 + " y",
         "Straße STRASSE straße", "abcdefgh abcdefghi abcdefgh abcdefghij", "😀" * 300]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 4 else None, t, [None, "en", "de"][i % 3], ["a", "b", None, "rare"][i * i % 4], 0, "clash", "clash", "clash", "clash", 0.5) for i, t in enumerate(TEXTS)]
    rows += [(100 + i, TEXTS[i % 12], "en", f"s{i % 5}", *rows[0][4:]) for i in range(200)]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)


def filled(doc_id, text):
    """(units, form, output) as the contract of the format has it."""
    text = text or ""
    units = [m.start() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text, re.S)] + [len(text)]
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units) - 1, "plain", text
    low, high = sorted(units[x % len(units)] for x in h[:2])
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return len(units) - 1, "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units) - 1, "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_as_in_plain_python(docs):
    rows = fill_in_middle.filled_in(docs)
    rows = rows.withColumn("restored", fill_in_middle.restored(rows.output, rows.form)).collect()
    given = Counter((r.doc_id, r.text or "") for r in docs.collect())
    assert Counter((r.doc_id, r.restored) for r in rows) == given
    for r in rows:
        assert (r.n, r.form, r.output) == filled(r.doc_id, r.restored)
        assert r.form == "plain" or r.output.count("<") >= 3 and r.prefix_chars + r.middle_chars <= len(r.restored)
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_cuts_fall_on_every_unit_of_short_and_long_texts():
    for text in ("", "ab1", "日a", "x" * 256, "1" * 256, "a1" * 700, "é" * 128 + "b" * 600):
        units = [m.start() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)] + [len(text)]
        for k in {0, 1, len(units) // 2, len(units) - 1} & set(range(len(units))):
            got = fill_in_middle.cuts(pa.array(["ab", text]), pa.array([0, k]), pa.array([0, len(units) - 1]))[1].as_py()
            assert got == {"n": len(units) - 1, "prefix_chars": units[k], "middle_chars": len(text) - units[k]}


def test_filters_keep_and_merge_every_fingerprint():
    random = np.random.default_rng(3)
    parts = []
    for size in (1, 2, 1000, 5000):
        prints, counts = np.unique(random.integers(0, 2**40, size, dtype=np.uint64) | np.uint64(5 << 61), return_counts=True)
        again = exact_duplicates.unpacked(exact_duplicates.packed(prints, counts + (prints % np.uint64(3) == 0), 3), 3)
        assert (again[0] == prints).all() and (again[1] == counts + (prints % np.uint64(3) == 0)).all()
        parts.append(again)
    fp, count = exact_duplicates.merged(*map(list, zip(*parts, strict=True)))
    expected = Counter()
    for prints, counts in parts:
        expected.update(dict(zip(prints.tolist(), counts.tolist(), strict=True)))
    assert dict(zip(fp.tolist(), count.tolist(), strict=True)) == expected and (np.diff(fp.astype(object)) > 0).all()


@pytest.mark.parametrize("size", [1 << 18, 4])
def test_repeated_fingerprints_equal_counting(spark, monkeypatch, size):
    monkeypatch.setattr(exact_duplicates, "RANGE", size)
    values = [int(x) for x in np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 60)]
    values += values[:20] * 3 + values[:1] * 500 + [0, -1, -1]
    got = {r.fp: r.copies for r in exact_duplicates.repeated_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long").repartition(5)).collect()}
    assert got == {v: n for v, n in Counter(values).items() if n > 1}


def test_texts_that_share_a_fingerprint_stay_apart(docs, monkeypatch):
    from pyspark.sql import functions as F

    groups = defaultdict(list)
    for r in docs.collect():
        groups[r.text or ""].append(r.doc_id)
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(7).cast("long"))
    for r in exact_duplicates.exact_copies(docs).collect():
        text = next(t for t in groups if hashlib.sha256(t.encode()).hexdigest() == r.text_sha256)
        keep = max(i for i in groups[text] if i is not None)
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(groups[text]), r.doc_id == keep)


def test_equal_texts_equal_grouping(docs):
    groups = defaultdict(list)
    for r in docs.collect():
        groups[hashlib.sha256((r.text or "").encode()).hexdigest()].append(r.doc_id)
    rows = exact_duplicates.exact_copies(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        keep = max(i for i in groups[r.text_sha256] if i is not None)
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(groups[r.text_sha256]), r.doc_id == keep)


def divergence(rows, least, top):
    """Every (lang, source, part, item): (value, rank), counted with dictionaries."""
    counts, documents, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for r in rows:
        lang, source = r.lang or "", r.source or ""
        terms = ["".join(c.lower() if c.isascii() else c for c in t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", r.text or "")]
        sources[lang].add(source)
        counts[lang, source].update(terms)
        documents[lang].update(set(terms))
    out = {}
    for lang, every in sources.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        share = {}
        for s in every:
            total = sum(counts[lang, s][t] for t in kept)
            share[s] = {t: 1 + 10**9 * (counts[lang, s][t] + 2) // (total + 2 * len(kept)) for t in kept}
        total = sum(counts[lang, s][t] for t in kept for s in every)
        whole = {t: 1 + 10**9 * (sum(counts[lang, s][t] for s in every) + 2) // (total + 2 * len(kept)) for t in kept}
        for s in every:
            pairs = {o: sum((share[s][t] - share[o][t]) ** 2 // (share[s][t] + share[o][t]) for t in kept) for o in every - {s}}
            marks = {t: (share[s][t] - whole[t]) ** 2 // (share[s][t] + whole[t]) for t in kept if counts[lang, s][t] and share[s][t] > whole[t]}
            for part, values, last in (("pair", pairs, None), ("term", marks, top)):
                best = sorted(values.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:last]
                out |= {(lang, s, part, item): (value, i + 1) for i, (item, value) in enumerate(best)}
    return out


@pytest.mark.parametrize("shard", [1 << 23, 100])
def test_source_differences_equal_dictionaries(docs, monkeypatch, shard):
    monkeypatch.setattr(source_divergence, "SHARD", shard)
    for least in (2, 10_000):
        got = {(r.lang, r.source, r.part, r.item): (r.value, r.rank) for r in source_divergence.source_divergence(docs, least, 3).collect()}
        assert got == divergence(docs.collect(), least, 3)


def test_pointers_sort_like_the_words_themselves():
    words = ["b", "abcdefgh", "abcdefghi", "abcdefgh", "a" * 40 + "b", "a" * 40, "é", "zz", "a" * 40, "abcdefghijklmnopq"]
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    start, length = source_divergence.word_pointers(data, np.array([0, len(data)]))
    order, first = source_divergence.sorted_pointers(data, start, length)
    assert [words[i] for i in order] == sorted(words, key=str.encode)
    assert first.sum() == len(set(words)) and order.tolist() == sorted(range(len(words)), key=lambda i: words[i].encode())


def test_empty_tables_and_no_words(spark, docs):
    none = docs.limit(0)
    assert fill_in_middle.filled_in(none).count() == exact_duplicates.exact_copies(none).count() == source_divergence.source_divergence(none).count() == 0
    bare = spark.createDataFrame([(1, None, "en", "a"), (2, "1 2", "en", "b")], "doc_id long, text string, lang string, source string")
    assert sorted(source_divergence.source_divergence(bare).collect()) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]


def test_group_seating_is_close_to_seating_one_by_one():
    copies, customers, share, strength = 3000, 2000, 0.02, 3.0
    random = np.random.default_rng(0)
    single = np.ones(copies)
    for sat in range(1, customers):
        new = (strength + 0.8 * single) * share
        single += random.random(copies) < new / (new + sat - 0.8 * single)
    ones = np.ones(copies)
    groups = language_model.seated(np.full(copies, customers), strength * share * ones, 0.8 * share * ones, 0.8, random)
    assert groups.mean() == pytest.approx(single.mean(), rel=0.03) and groups.std() == pytest.approx(single.std(), rel=0.1)
