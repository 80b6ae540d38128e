"""Each operator against a brute-force version or the library it must agree with.

All texts, vectors and pages are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerwatch.llm import embedding_links, near_text, packing, page_text, quality_model, quality_rules, repeats
from ledgerwatch.llm.byte_codec import ByteCodec
from ledgerwatch.llm.language_id import identify_languages, keep_identified
from ledgerwatch.llm.language_model import score_texts
from ledgerwatch.llm.piece_codec import PieceCodec, code_digests, encode_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id bigint, text string, lang string, score double"


def model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(rng, n, stems=("eins", "zwei", "drei", "été", "six", "a", "bb", "ccc", "Dd")):
    return " ".join(rng.choice(stems) + str(rng.randint(0, 9)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Odd rows, copies, near copies and a passage that many texts share."""
    rng = random.Random(5)
    passage, long = words(rng, 70), words(rng, 300)
    rows = [None, "", "   \n", "x", "one two three four", "One  two\tthree FOUR", "a" * 900, "ab" * 300, "日本語" * 200, passage, long, long]
    for k in range(60):
        near = long.split()
        for _ in range(rng.randint(1, 12)):
            near[rng.randrange(len(near))] = f"new{k}"
        rows.append(" ".join(near))
        rows.append(words(rng, rng.randint(0, 20)) + passage[rng.randint(0, 30):] + words(rng, rng.randint(0, 100)))
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    # ``score`` and ``lang`` clash with names that some operators return.
    return spark.createDataFrame([(i, t, None if i % 3 else "xx", 0.5) for i, t in texts], DOCS).repartition(5).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_equal_all_pairs(docs, texts):
    sets = {}
    for i, t in texts:
        w = WORD.findall((t or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in range(a):
                if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    low, high = sorted((root[a], root[b]))
                    root = {k: low if v == high else v for k, v in root.items()}
        break
    got = near_text.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), root[i]) for i in sets}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)
    assert near_text.keep_first_copies(docs).count() == len(set(root.values()))


def test_rare_links_among_many_unlike_candidates(spark):
    """Texts of one template, most pairs just below the similarity: a text's few links are not its likeliest candidates."""
    rng = random.Random(8)
    template = [f"w{k}" for k in range(400)]
    rows, held = [], np.zeros((700, 396), np.float32)
    for i in range(700):
        own = template.copy()
        for k in rng.sample(range(400), 8):
            own[k] = f"{i}x{k}"
        rows.append((i, " ".join(own)))
        held[i, [k for k in range(396) if own[k : k + 5] == template[k : k + 5]]] = 1
    both = held @ held.T
    linked = 100 * both >= 75 * (2 * 396 - both)
    np.fill_diagonal(linked, True)
    group = np.arange(700)
    for _ in range(700):
        group = np.where(linked, group, 700).min(axis=1)
    got = near_text.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group.tolist()))


def test_repeats_equal_a_count_of_all_strings(docs, texts, monkeypatch):
    seen = Counter()
    for _, t in texts:
        raw = (t or "").encode()
        seen.update(raw[k : k + 400] for k in range(len(raw) - 399))
    want = {}
    for i, t in texts:
        raw = (t or "").encode()
        gone = np.zeros(len(raw) + 1, bool)
        for k in range(len(raw) - 399):
            if seen[raw[k : k + 400]] > 1:
                gone[k : k + 400] = True
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        want[i] = (len(raw), int(gone.sum()), int((gone[:-1] & ~np.roll(gone, 1)[:-1]).sum()), hashlib.sha256(kept).hexdigest())
    for group in (repeats.GROUP, 10):  # sorted at once, and after cutting large groups
        monkeypatch.setattr(repeats, "GROUP", group)
        assert {r[0]: tuple(r)[1:] for r in repeats.repeat_digests(docs).collect()} == want
    shorter = repeats.without_repeats(docs)
    assert shorter.columns == docs.columns and shorter.count() == len(texts)
    assert shorter.filter("text is null").count() == 1


def test_passages_of_fifty_words_are_cut_by_the_pipeline(spark):
    # Made-up words: one passage of 51 of them, shorter than 400 bytes, stands in two texts.
    rng = random.Random(5)
    words = lambda n: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))
    passage, rest = words(51), [words(80) for _ in range(5)]
    texts = [f"{rest[0]} {passage} {rest[1]}", f"{rest[2]} {passage} {rest[3]}", rest[4]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = dict(corpus_pipeline.no_repeats(spark, docs, "").collect())
    assert got == {0: rest[0] + rest[1], 1: rest[2] + rest[3], 2: rest[4]}


def test_suffix_groups_find_equal_strings():
    rng = np.random.default_rng(2)
    data = np.tile(rng.integers(97, 99, 30, dtype=np.uint8), 60)
    data[rng.integers(0, len(data), 6)] = 122
    starts = np.arange(len(data) - repeats.LENGTH)
    strings = [data[s : s + repeats.LENGTH].tobytes() for s in starts]
    n = Counter(strings)
    assert repeats.suffix_groups(data, starts, np.zeros(len(starts), int)).tolist() == [n[s] > 1 for s in strings]


def test_piece_codec_agrees_with_the_library(docs, texts):
    from sentencepiece import SentencePieceProcessor

    path = model("piece_bpe_32k.model")
    library, own, rng = SentencePieceProcessor(model_file=path), PieceCodec(path), random.Random(1)
    odd = ["  a  b ", "▁x▁ y", "<0x41> <s> </s>", "a\x00b", "😀😀 a", "é́ \xa0 "]
    odd += ["".join(rng.choice("ab the in er  \n.é▁日-=_#01") for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    for text in odd:
        ids = own.encode(text)
        assert ids == library.encode(text) and own.decode(ids) == library.decode(ids), text
    ids = {i: library.encode(t or "") for i, t in texts}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    want = {i: (len(x), sha(",".join(map(str, x))), sha(library.decode(x))) for i, x in ids.items()}
    assert {r[0]: tuple(r)[1:] for r in code_digests(docs, path).collect()} == want
    assert {r.doc_id: r.ids for r in encode_texts(docs, path).collect()} == ids


def test_packing_places_every_token_once(docs, texts):
    from tokenizers import Tokenizer

    path = model("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rng = random.Random(3)
    own = ByteCodec(path)
    for _ in range(2000):
        text = "".join(rng.choice([*"abC in  \n\t.é日01'\xa0\r\x1c", "'ll", "<|endoftext|>"]) for _ in range(rng.randint(0, 40)))
        assert np.frombuffer(own(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text
    width = 128
    rows = packing.pack_documents(docs, path, width).orderBy("sequence_id", "offset").collect()
    sizes = {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts}
    end = Counter()
    for r in rows:
        assert r.offset == end[r.sequence_id] and r.length <= width
        end[r.sequence_id] += r.length
    assert max(end.values()) <= width and len(end) <= 1.05 * sum(sizes.values()) / width + 1
    for i, n in sizes.items():
        own_rows = sorted((r.piece, r.start, r.length) for r in rows if r.doc_id == i)
        assert sum(x[2] for x in own_rows) == n and all(x[2] == width for x in own_rows[1:])
        assert [x[1] for x in own_rows] == [sum(y[2] for y in own_rows[:k]) for k in range(len(own_rows))]


def test_plan_is_near_the_lower_bound():
    counts = np.bincount(np.random.default_rng(1).integers(1, 257, 20_000), minlength=257)
    chosen = packing.plan(counts)
    placed = np.zeros_like(counts)
    for config, n in chosen:
        assert sum(config) <= 256
        np.add.at(placed, list(config), n)
    assert (placed == counts).all()
    assert sum(n for _, n in chosen) <= 1.005 * (counts * np.arange(257)).sum() / 256 + 1


def test_few_untrusted_texts_are_joined_with_labels(spark):
    docs = spark.range(3000).selectExpr("nullif(id, 7) AS doc_id", "string(id) AS text").union(spark.createDataFrame([(9, "9")] * 2, "doc_id bigint, text string"))
    ids = spark.range(0, 3500, 3).withColumnRenamed("id", "doc_id")
    maybe, others = quality_rules.split_by_map(docs, ids)
    assert maybe.count() < 1100 and maybe.count() + others.count() == 3002
    marked = Counter(map(tuple, quality_rules.mark_trusted(docs, ids).collect()))
    assert marked == Counter([(str(i), i % 3 == 0) for i in range(3000)] + [("9", True)] * 2)


def test_quality_rules_count_as_written(docs, texts):
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs, F.col("doc_id") % 2 == 0).collect()}
    for i, t in texts:
        t = t or ""
        w, lines = WORD.findall(t), [x for x in t.split("\n") if WORD.search(x)]
        n = Counter(tuple(w[k : k + 8]) for k in range(len(w) - 7))
        again = {p for k in range(len(w) - 7) if n[tuple(w[k : k + 8])] > 1 for p in range(k, k + 8)}
        failed = len(w) < 20 or 100 * len(again) > 30 * len(w)
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(again), failed)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == want
        assert not (failed and r.kept)


def test_language_model_baseline_and_held_out(docs, texts):
    held = F.col("doc_id") % 7 == 2
    tokens = {i: [*WORD.findall((t or "").translate(LOWER)), None] for i, t in texts}
    count = Counter(w for i, ws in tokens.items() if i % 7 != 2 for w in ws)
    n, v = sum(count.values()), len(count)
    for r in score_texts(docs, held, model("piece_bpe_32k.model")).collect():
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(count[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in own))
        assert r.score < 0 and r.held_out == (r.doc_id % 7 == 2)


def test_lattice_sums_all_segmentations():
    from ledgerwatch.llm.lattice import WordScores, read_pieces
    from ledgerwatch.llm.words import find_words

    pieces = read_pieces(model("piece_bpe_32k.model"))
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=model("piece_bpe_32k.model"))
    prob = {library.id_to_piece(i).replace("▁", " ").encode(): math.exp(pieces.scores[i]) for i in range(259, pieces.size)}
    single = {b: math.exp(pieces.scores[i]) for b, i in enumerate(pieces.bytes_from)}

    def total(text):
        ways = [1.0] + [0.0] * len(text)
        for end in range(1, len(text) + 1):
            ways[end] = ways[end - 1] * single[text[end - 1]] + sum(ways[k] * prob.get(text[k:end], 0) for k in range(end))
        return ways[-1]

    for word in ("a", "thereafter", "été", "x" * 30, "日本"):
        raw = np.frombuffer(word.encode(), np.uint8)
        got = WordScores(pieces, pieces.scores[:, None])(find_words(raw, np.array([0, len(raw)])))
        assert got[0, 0] == pytest.approx(math.log(total(b" " + word.encode())))


def test_languages_and_quality_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = identify_languages(docs, F.col("doc_id") % 4 == 2, model("piece_bpe_32k.model"))
    held = found.join(docs.select("doc_id", "lang"), "doc_id").filter("held_out and lang is not null")
    assert held.filter("lang = lang_pred").count() >= 0.97 * held.count()
    judged = quality_model.classify_quality(docs).join(spark.read.parquet(f"{data_root}/sf0.01/labels.parquet"), "doc_id")
    assert judged.filter("kept = (quality = 1)").count() >= 0.97 * judged.count()


def test_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 16))
    x[300:700] = x[0] + 0.1 * rng.normal(size=(400, 16))
    x[700:750] = x[1]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)]
    rows += [(900, None, 0), (901, [], 0), (902, [0.0] * 16, 0), (903, [float("nan")] * 16, 0), (904, [None] * 16, 0), (905, x[0].tolist(), None), (906, x[0].tolist()[:8], 0)]
    got = {r.vec_id: r for r in embedding_links.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    linked = (u @ u.T >= 0.98) & (np.arange(900)[:, None] % 2 == np.arange(900) % 2)
    group = np.arange(900)
    for _ in range(20):
        group = np.where(linked, group, 900).min(axis=1)
    for i in range(907):
        want = (linked[i].sum() - 1, group[i]) if i < 900 else (0, i)
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (*want, want[1] == i)


def test_page_text(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><ul><li><a href=/>Home</a></ul></nav><div class='cookie-notice'>We use cookies</div>"
        "<div class=post><h2>Title {0}</h2><p>Text   number {0} &amp; <b>mo</b>re.<script>var a='</p>'</script></div>"
        "<div class=comments><p>Nice {0}</div><div>All rights reserved</div><footer>{0} end"
    )
    rows = [(i, f"http://a.b/{i}", page.format(i)) for i in range(8)] + [(90, None, None), (91, "x", "plain <b>text</b>"), (92, "http://a.b/", "")]
    got = {r.page_id: r.text for r in page_text.extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {i: f"Title {i}\n\nText number {i} & more." for i in range(8)} | {90: "", 91: "plain text", 92: ""}


def test_wrapper_folds_repeats_and_marks_optional_parts():
    item = ["ul", "#", "/ul"]
    assert page_text.folded(["body", *item, *item, *item, "/body"])[0] == ["body", *item, "/body"]
    merged, old, new = page_text.align(["a", "#", "/a"], ["a", "b", "#", "/b", "/a"])
    assert [merged[k] for k in old] == ["a", "#", "/a"] and [merged[k] for k in new] == ["a", "b", "#", "/b", "/a"]


def test_empty_tables(spark, no_docs):
    pieces, tokens = model("piece_bpe_32k.model"), model("byte_bpe_50k.json")
    held = F.lit(False)
    for found in (
        near_text.near_duplicates(no_docs),
        repeats.repeat_digests(no_docs),
        code_digests(no_docs, pieces),
        packing.pack_documents(no_docs, tokens),
        quality_rules.judge_quality(no_docs, held),
        quality_model.keep_good(no_docs),
        score_texts(no_docs, held, pieces),
        identify_languages(no_docs, held, pieces),
        keep_identified(no_docs, pieces),
        embedding_links.near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")),
        page_text.extract_main_text(spark.createDataFrame([], "page_id bigint, url string, html string")),
    ):
        assert found.count() == 0
