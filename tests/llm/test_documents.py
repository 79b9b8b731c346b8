"""Operators on documents against brute force, on small made-up rows with odd cases among them."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventide.llm.benchmark_leaks import benchmark_leaks
from eventide.llm.components import connected_components
from eventide.llm.exact_copies import exact_copies, without_copies
from eventide.llm.line_templates import without_template_lines
from eventide.llm.packing import hilbert_key, packed_sequences
from eventide.llm.repeated_passages import without_repeated_passages
from eventide.llm.repeated_substrings import without_repeated_substrings
from eventide.llm.similar_documents import similar_documents

SCHEMA = "doc_id long, text string, row string, body string, id int"


def _texts() -> dict[int, str | None]:
    """Made-up texts: copies, near copies, shared passages, repeats within a text, nulls and a very long one."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeé", k=pick.randint(1, 7))) for _ in range(400)]
    some = lambda n: " ".join(pick.choices(words, k=n))
    base, shared, long = some(150), some(70), some(9000)
    near = base.split()
    near[20] = near[120] = "changed"
    texts = [base, base, base.replace(" ", " \n\t", 3), " ".join(near), some(20) + " " + shared + " " + some(30), shared + "\n" + some(5),
             some(8) + " " + shared, "la la la " * 80, long, long[:30000], None, None, "", "   \n", "one", "One", "one two", some(40)]
    texts += [some(pick.randint(1, 200)) for _ in range(30)]
    texts += ["ends <|endoftext|> here<|ENDOFTEXT|>, it's", "<|startoftext|>"]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns carry names that the operators use inside.
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in texts.items()], SCHEMA).repartition(3)


def test_exact_copies(docs, texts):
    plain = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t in texts.items()}
    groups = collections.defaultdict(list)
    for i, t in plain.items():
        groups[t].append(i)
    got = {r["doc_id"]: tuple(r)[1:] for r in exact_copies(docs).collect()}
    assert got == {i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest())
                   for i, t in plain.items()}
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {min(g) for g in groups.values()}


def test_a_common_text_and_repeated_rows_keep_one(spark):
    rows = spark.createDataFrame([(i % 1500, "same  text" if i % 3 else f"text {i % 1500}") for i in range(3000)], "doc_id long, text string")
    got = exact_copies(rows).where("kept").groupBy("doc_id").count().collect()
    assert len(got) == 501 and all(r["count"] == 1 for r in got)
    assert without_copies(rows).count() == 501


def test_repeated_passages(docs, texts):
    first, expected = {}, {}
    for i, t in sorted(texts.items()):
        words = (t or "").encode().split()
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k:k + 50]), i) < i:
                gone.update(range(k, k + 50))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        expected[i] = (len(words), len(gone), hashlib.sha256(kept).hexdigest())
    got = without_repeated_passages(docs)
    assert {r["doc_id"]: (r["units"], r["removed"], r["kept_sha256"]) for r in got.collect()} == expected
    assert any(e[1] for e in expected.values())


def test_repeated_substrings(docs, texts):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = collections.Counter(d[k:k + 400] for d in data.values() for k in range(len(d) - 399))
    expected = {}
    for i, d in data.items():
        gone = bytearray(len(d))
        for k in range(len(d) - 399):
            if seen[d[k:k + 400]] > 1:
                gone[k:k + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(d, gone) if not g)
        expected[i] = (len(d), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest())
    got = without_repeated_substrings(docs)
    assert {r["doc_id"]: (r["units"], r["removed"], r["spans"], r["kept_sha256"]) for r in got.collect()} == expected


def test_repeats_are_compared_where_they_lie(docs, monkeypatch):
    from eventide.llm.tables import Scratch

    plans, stored = [], Scratch.stored
    monkeypatch.setattr(Scratch, "stored", lambda self, df, *more: (
        plans.append(df._jdf.queryExecution().executedPlan().toString()) or stored(self, df, *more)))
    without_repeated_substrings(docs)
    of_bundles = [plan for plan in plans if "landmark" in plan]
    assert of_bundles and not any("Join" in plan for plan in of_bundles)


def test_similar_documents(docs, texts):
    sets = {}
    for i, t in texts.items():
        words = (t or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    group, links = {i: i for i in sets}, collections.Counter()
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                links.update((a, b))
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r["doc_id"]: tuple(r)[1:] for r in similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], links[i]) for i in sets}


def test_texts_that_share_single_passages_are_not_compared(spark, monkeypatch):
    """Every two of these made-up texts share one passage, so chance meetings alone would tie them all together."""
    from eventide.llm import similar_documents as module

    texts = [" ".join(f"w{min(i, j)}-{max(i, j)}-{k}" for j in range(40) if j != i for k in range(9)) for i in range(40)]
    sizes = []
    verified = module._verified
    monkeypatch.setattr(module, "_verified", lambda groups, similar: (
        sizes.extend(r["count"] for r in groups.groupBy("component").count().collect()) or verified(groups, similar)))
    got = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r["component_id"] == r["doc_id"] and r["n_links"] == 0 for r in got) and len(got) == 40
    assert max(sizes, default=0) < 20


def test_similar_documents_of_a_large_group(spark, monkeypatch):
    words = [f"w{i}" for i in range(400)]
    # Each text is a little longer than the one before, so that links chain over all sizes.
    docs = spark.createDataFrame([(i, " ".join(words[:20 + 8 * i])) for i in range(48)], "doc_id long, text string")
    whole = {tuple(r) for r in similar_documents(docs).collect()}
    monkeypatch.setattr("eventide.llm.similar_documents.BLOCK", 4)
    assert {tuple(r) for r in similar_documents(docs).collect()} == whole
    sizes = [16 + 8 * i for i in range(48)]
    links = [sum(100 * min(a, b) >= 80 * max(a, b) for b in sizes) - 1 for a in sizes]
    assert [r[3] for r in sorted(whole)] == links


def test_a_group_of_a_thousand_documents_is_sent_out_once(spark):
    from eventide.llm.similar_documents import _blocked
    leads = spark.range(1000).selectExpr("id", "100L as n", "1L as copies", "cast('' as binary) as shingles")
    groups = spark.range(1000).selectExpr("id as node", "0L as component")
    assert _blocked(leads, groups, 80).count() == 1000
    long = leads.selectExpr("id", "100000L as n", "copies", "shingles")
    largest = _blocked(long, groups, 80).where("left = right").groupBy("left").count().agg({"count": "max"}).first()[0]
    assert largest < 50  # long documents are compared in smaller blocks


def test_connected_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (70, 60), (80, 80)], "a long, b long")
    got = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50, 70: 50}


def test_packing_round_trip(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in packed_sequences(docs, path).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, t in texts.items():
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], np.uint32)
        assert b"".join(r["ids"] for r in sorted(pieces[i], key=lambda r: r["start"])) == ids.tobytes()
        assert {r["doc_tokens"] for r in pieces[i]} == {len(ids)}
    for rows in sequences.values():
        end = 0
        for r in sorted(rows, key=lambda r: r["offset"]):
            assert r["offset"] == end and r["length"] == len(r["ids"]) // 4
            end += r["length"]
        assert end <= 2048 and end & (end - 1) == 0


def test_hilbert_neighbours_are_one_step_apart():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    key = hilbert_key(grid, 3)
    assert sorted(key.tolist()) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(key)], axis=0)).sum(axis=1) == 1).all()


def test_line_templates(spark):
    own = "own words number x about something else here"
    names = "Ann Bob Cid Dee Eva Fay Gus Hal Ida Jon Kay Lea".split()
    rows = [(i, f"Posted in news by {name} on {i} May 2020 at noon\nonly{name} says{name} this{name}\n") for i, name in enumerate(names)]
    rows += [(100, None), (101, ""), (102, own)]
    got = {r["doc_id"]: r for r in without_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i]["text"] == f"only{name} says{name} this{name}\n" and got[i]["n_removed"] == 1 for i, name in enumerate(names))
    assert got[100]["text"] == "" and got[101]["n_removed"] == 0 and got[102]["text"] == own


def test_line_templates_that_begin_alike(spark):
    names = "Ann Bob Cid Dee Eva Fay Gus Hal Ida Jon Kay Lea".split()
    forms = ["Read more stories by {} in our weekly letter", "Read more stories from {} on this partner site"]
    rows = [(100 * k + i, form.format(name)) for k, form in enumerate(forms) for i, name in enumerate(names)]
    # One long document has many lines of its own in the same leaf.
    own = "\n".join(f"Read more stories {a}a {b}b {a}c {b}d {a}e {b}f" for a in names for b in names)
    rows.append((999, own))
    got = {r["doc_id"]: r for r in without_template_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(got[i]["n_removed"] == 1 for i, _ in rows[:-1]) and got[999]["text"] == own


def test_benchmark_leaks(spark):
    question = ("A train with {} cars leaves {} at noon. If each car seats {} people and {} boards in {}, "
                "how many can {} join after {} hours?")
    items = spark.createDataFrame([(1, question.format(40, "Paris", 40, "Anna", "Paris", "Anna", 3)), (2, None), (3, "Too short")], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "Intro. " + question.format(55, "Rome", 55, "Tom", "Rome", "Tom", 7)), (2, question.format(55, "Rome", 12, "Tom", "Oslo", "Eve", 7)),
        (3, None), (4, question.format(40, "Paris", 40, "Anna", "Paris", "Anna", 3).lower()), (5, "Too short"), (6, "")], "doc_id long, text string")
    got = {r["doc_id"]: r["changed_values"] for r in benchmark_leaks(docs, items).collect()}
    assert set(got) == {1, 4} and got[1] > 0 and got[4] == 0


def test_benchmark_leaks_with_values_of_other_lengths(spark):
    one = "if a farmer sells some apples for {} coins and keeps the rest of them"
    more = "How far is it from {} to the coast when {} drives at {} miles an hour through rain?"
    short = "how many people now live in New York"
    items = spark.createDataFrame([(1, one.format(40)), (2, more.format("Paris", "Anna", 40)), (3, short)], "item_id long, text string")
    docs = spark.createDataFrame([
        (1, one.format("1,250")), (2, one.format(2.5)), (3, more.format("New York", "Mary Ann Lee", "1,002.5")), (4, short),
        (5, "if a farmer sells 1,250 old cows")], "doc_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, items).collect()} == {(1, 1), (2, 1), (3, 2), (4, 3)}
    assert {(r["item_id"], r["doc_id"]) for r in benchmark_leaks(
        items.withColumnRenamed("item_id", "doc_id"), docs.withColumnRenamed("doc_id", "item_id")).collect()} >= {(1, 1), (2, 1), (3, 2), (4, 3)}


def test_benchmark_leaks_with_names_that_open_sentences(spark):
    question = "{0} has {1} apples. {0} eats {2} of them. {3} brings {1} more. How many apples does {0} have?"
    items = spark.createDataFrame([(1, question.format("Tom", 5, 2, "Anna"))], "item_id long, text string")
    docs = spark.createDataFrame([(1, question.format("Mary Ann", 8, 3, "Bob")), (2, "Tom has many apples. Anna eats some of them. Bob brings more.")],
                                 "doc_id long, text string")
    assert [r["doc_id"] for r in benchmark_leaks(docs, items).collect()] == [1]


def test_empty_tables(spark, docs):
    none = docs.where("false")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for operator in (exact_copies, without_copies, without_repeated_passages, without_repeated_substrings, similar_documents,
                     without_template_lines, lambda d: packed_sequences(d, path)):
        assert operator(none).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks(docs, items).count() == 0
