"""Token alignment, collocations and best inner products against brute force, on small made-up rows."""

import collections
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm.collocations import collocations
from eventide.llm.token_alignment import aligned_tokens, byte_alphabet
from eventide.llm.top_inner_products import top_inner_products

BYTE_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECE_MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

#: Made-up texts with odd white space, special tokens as text, other scripts and characters that B changes.
ODD_TEXTS = [None, "", " ", "  \n\t", "a\nb\r\nc,\r\n d", "x ▁ y", "日本語　テキスト、 です。   x", "it's <|endoftext|> <s> </s> ok ", "\n", "\nfoo",
             "tab\there\n\n\nnew  two   three \x1c b\x85 c", "é é ﬁ", "end\n", "\r\n x\r y {\r\n }\r", "a  b c \x0b\x0c d", "🙂🙂 a🙂", "xx" * 3000]


def _texts(count: int) -> list[str | None]:
    pick = random.Random(3)
    words = ["the", "of", "a", "New", "York", "new", "york", "tokens", "unlikely", "ärger", "x1", "don't", "café"]
    return [*ODD_TEXTS, *["".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ". ", ", ", "\n"]) for _ in range(pick.randint(1, 120)))
                          for _ in range(count)]]


def _alignment(texts: list[str | None]) -> list[tuple]:
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model, b_model, alphabet = Tokenizer.from_file(BYTE_TOKENIZER), SentencePieceProcessor(model_file=PIECE_MODEL), byte_alphabet()
    a_model.encode_special_tokens = True
    links, rows = collections.Counter(), []
    for text in texts:
        plain = (" " + text).encode() if text else b""
        a = a_model.encode(plain.decode(), add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [bytes(alphabet[c] for c in a_model.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if b"".join(a_bytes) != plain or b"".join(b_bytes) != plain:
            a = b = a_bytes = b_bytes = []
        ends_a, ends_b = ({int(end): i for i, end in enumerate(np.cumsum([len(t) for t in side]))} for side in (a_bytes, b_bytes))
        own, groups, i, j = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            groups.append(",".join(map(str, a[i:ends_a[end] + 1])) + "|" + ",".join(map(str, b[j:ends_b[end] + 1])))
            i, j = ends_a[end] + 1, ends_b[end] + 1
            own.append((a[i - 1], b[j - 1]))
        links.update(own)
        rows.append((len(a), len(b), own, ";".join(groups)))
    best = collections.Counter()
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    return [(a, b, len(own), len(own), sum(links[p] == best[p[1]] for p in own), sum(links[p] for p in own), groups) for a, b, own, groups in rows]


def test_aligned_tokens(spark):
    texts = _texts(60)
    docs = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(texts)], "doc_id long, text string, run string, id int, groups string").repartition(3)
    got = sorted(tuple(r) for r in aligned_tokens(docs, BYTE_TOKENIZER, PIECE_MODEL).collect())
    assert got == [(i, *row) for i, row in enumerate(_alignment(texts))]
    assert aligned_tokens(docs.where("false"), BYTE_TOKENIZER, PIECE_MODEL).count() == 0


def test_aligned_tokens_of_repeated_and_unnamed_rows(spark):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (1, "one")], "doc_id long, text string")
    got = aligned_tokens(docs, BYTE_TOKENIZER, PIECE_MODEL).select("doc_id", "n_links", "count_sum").collect()
    assert sorted(map(tuple, got), key=str) == [(1, 1, 3), (None, 2, 5), (None, 2, 5)]


def _collocations(rows: list[tuple], least: int, results: int) -> list[tuple]:
    counts, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    for language, text in rows:
        language = "und" if language is None else language
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[language] += len(words)
            counts[language].update(tuple(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    out = []
    for language, count in counts.items():
        held = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = {p[i:i + k] for p, a in held.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * count[p[i:i + k]]}
        ranked = []
        for phrase in held.keys() - covered:
            a = held[phrase]
            score, _, l, r = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]]) for k in range(1, len(phrase)))
            ranked.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(language, i, p.decode(), -a, l, r, sizes[language], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:results], 1)]
    return sorted(out)


def test_collocations(spark):
    texts = _texts(150)
    rows = [(i // 2, [None, "en", "de"][i % 3], t, "x") for i, t in enumerate(texts + texts[-20:])]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, language string").repartition(4)
    for least, results in ((5, 2000), (2, 7)):
        got = sorted(tuple(r) for r in collocations(docs, min_count=least, results=results).collect())
        assert got == _collocations([(r[1], r[2]) for r in rows], least, results) and got
    assert collocations(docs.where("false")).count() == 0


@pytest.mark.parametrize("width", [1, 6])
def test_top_inner_products(spark, width):
    draw = np.random.default_rng(width)
    vectors = [(draw.normal(size=width) * draw.choice([0.1, 1, 5])).tolist() for _ in range(300)]
    # Repeated and zero vectors, one of another length, and vectors that take no part.
    vectors += [vectors[0]] * 200 + [[0.0] * width] * 30 + [[2.0], None, [None] * width, [float("nan")] * width, [float("inf")] * width, [1e300] * width]
    order = draw.permutation(len(vectors)).tolist()
    rows = [(i, vectors[o], 1) for i, o in enumerate(order)] + [(10, vectors[1], 1), (None, vectors[2], 1)]
    whole = [(i, np.floor(256 * np.pad(np.array(v), (0, width - len(v)))).astype(int)) for i, v, _ in rows
             if i is not None and v is not None and all(x is not None and abs(x) < 1e200 for x in v)]
    expected = []
    for place, (i, query) in enumerate(whole):
        if i % 10 == 0:
            best = sorted((-int(query @ v), j) for other, (j, v) in enumerate(whole) if other != place)[:5]
            expected += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, length int").repartition(3)
    got = top_inner_products(table, F.col("vec_id") % 10 == 0)
    assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
    assert top_inner_products(table.where("false"), F.col("vec_id") % 10 == 0).count() == 0
    few = top_inner_products(table.where("vec_id in (11, 12)"), F.col("vec_id") == 11)
    assert [r["rank"] for r in few.collect()] in ([1], [])


def test_numbers_of_phrases_take_few_bytes():
    import numpy as np

    from eventide.llm.collocations import _packed, _unpacked

    ids = (np.arange(6000) * 7919 % 60_000) + (5 << 40)
    assert (_unpacked(_packed(ids)) == ids).all() and len(_packed(ids)) < 3 * len(ids)
    assert len(_unpacked(_packed(ids[:0]))) == 0
