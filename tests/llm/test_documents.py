"""Operators on documents against brute force, over small made-up texts."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from candela.llm import bpe, decontamination, packing, quality, repeats, similarity, staging, toxicity
from candela.llm.hashing import text_chunks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, row string, digit bigint, ranges int"


def invented(seed, n, words=60):
    choose = random.Random(seed)
    vocabulary = ["".join(choose.choices("abcdefgéß", k=choose.randint(1, 9))) for _ in range(words)]
    return " ".join(choose.choices(vocabulary, k=n))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, long, short, empty and null texts."""
    base, passage = [invented(i, 120) for i in range(4)], invented(9, 40)
    near = base[0].split()
    rows = [*base, base[0], base[1].upper(), " ".join([*near[:50], "new", *near[51:]]), " ".join([*near[:-3], "an", "other", "end"])]
    rows += [base[2][:300] + " " + passage, "x " + passage + " y", passage, passage[:99], "ab" * 150, "=" * 250]
    rows += ["one two three", "ONE two\tthree", "one", "", None, " \n ", invented(7, 5000), "a b c\na b c\n\n#|#\na b c"]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "row", 1, 2) for i, t in texts.items()], SCHEMA).repartition(3)


def shingles(text):
    words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_components_of_similar_documents(docs, texts):
    sets = {i: shingles(t) for i, t in texts.items()}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_documents(docs).collect()}
    assert found == {i: (len(s), component[i]) for i, s in sets.items()}
    kept = similarity.keep_one_of_similar(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, c in component.items() if i == c}


def test_prefixes_are_compared_by_the_beginnings_of_their_hashes():
    # Two prefixes of 21 hashes that all begin alike, and one that shares nothing with them.
    alike, other = bytes(3 * 21), bytes(range(1, 1 + 3 * 21))
    table = pa.table({"data": [alike, alike, other], "n": [100] * 3, "end": [5] * 3})
    similar = similarity.maybe_similar_groups(table)
    assert (similar[0, 1], similar[0, 2], similar[1, 2]) == (True, False, False)


def test_similar_documents_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_SETS", 4)
    words = invented(3, 100).split()
    rows = [(i, " ".join([*words[:i * 4], f"w{i}", *words[i * 4 + 1:]])) for i in range(20)]
    found = similarity.similar_documents(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.component_id for r in found} == {0}


@pytest.mark.parametrize("block", [3, 512])
def test_chains_of_near_copies(spark, monkeypatch, block):
    """Copies that drift away from the first, texts that share only a passage,
    and longer and shorter versions."""
    monkeypatch.setattr(similarity, "BLOCK_SETS", block)
    choose, texts = random.Random(11), []
    for family in range(4):
        words = invented(family, 90, words=300).split()
        for step in range(12):
            texts.append(" ".join(words))
            at = choose.randrange(len(words))
            words = words[:at] + [f"n{family}{step}"] * choose.randint(0, 2) + words[at + choose.randint(0, 3):]
    shared = invented(77, 30)
    texts += [f"{invented(i, 60, words=300)} {shared}" for i in range(100, 110)]
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b in range(a):
            if 100 * len(x & sets[b]) >= 80 * len(x | sets[b]):
                old, new = sorted((component[a], component[b]))[::-1]
                component = [new if c == old else c for c in component]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    assert {r.doc_id: r.component_id for r in similarity.similar_documents(rows).collect()} == dict(enumerate(component))
    assert len(set(component[:48])) < 30


def cut_by_hand(texts):
    seen, result = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = [False] * len(data)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = [True] * 100
            seen.add(data[at:at + 100])
        left = bytes(b for b, g in zip(data, gone) if not g)
        result[i] = (len(data), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)), left)
    return result


@pytest.mark.parametrize("held", [1 << 18, 5])
def test_repeated_passages_go(docs, texts, monkeypatch, held):
    monkeypatch.setattr(repeats, "HELD_PLACES", held)
    cut = repeats.remove_repeats(docs)
    assert cut.columns[:5] == docs.columns
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in cut.collect()}
    assert found == cut_by_hand(texts)


def test_repeated_rows_and_missing_ids(spark):
    text = invented(1, 80)
    rows = spark.createDataFrame([(1, text), (1, text), (None, text), (2, None)], "doc_id bigint, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in repeats.remove_repeats(rows).collect()) == [
        (0, len(text.encode())), (1, 0), (1, 0), (2, 0)
    ]
    similar = similarity.similar_documents(rows).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in similar) == [(0, 1), (1, 1), (1, 1), (2, 2)]


def test_benchmark_items_in_documents(spark, docs, texts):
    long = WORD.findall(texts[20])
    items = [" ".join(long[2000:2030]), " ".join([*long[100:140], "x"]).replace("a", "A").replace("é", "É"), invented(99, 30), "two three", "", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.find_benchmark_items(docs, benchmark).collect()}
    assert found.keys() == {(20, 0), (20, 1), (14, 3), (15, 3)}
    assert found[20, 0] == 1 and 0.9 < found[20, 1] < 1
    assert decontamination.drop_contaminated(docs, benchmark).count() == len(texts) - 3


def test_each_row_is_searched_for_benchmark_items(spark):
    item, clean = invented(1, 30), invented(2, 40)
    rows = [(None, f"x {item} y", 1), (None, clean, 2), (5, item, 3), (5, clean, 4), (5, None, 5), (None, None, 6), (7, clean, 7), (7, clean, 7)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, found int")
    kept = decontamination.drop_contaminated(table, spark.createDataFrame([(0, item)], "item_id bigint, text string"))
    assert kept.columns == table.columns
    assert sorted(r["found"] for r in kept.collect()) == [2, 4, 5, 6, 7, 7]


def test_quality_measures(docs, texts):
    judged = quality.judge(quality.text_measures(docs))
    for r in judged.collect():
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i:i + 3])] > 1}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(covered)
        )
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert judged.where("kept and base_failed").isEmpty()


RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_token_ids_are_the_librarys(docs, texts, spark, monkeypatch):
    monkeypatch.setattr(bpe, "PIECE_CHARS", 50)
    tokenizer = bpe.Tokenizer(spark, RANKS)
    with open(RANKS, "rb") as f:
        whole = bpe.encoding(f.read())
    ids = docs.select("doc_id", tokenizer.encode(docs.text).alias("ids"))
    for r in ids.select("*", tokenizer.decode(ids.ids).alias("bytes")).collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == whole.encode_ordinary(text)
        assert bytes(r.bytes) == text.encode()
        assert sum(map(whole.encode_ordinary, bpe.text_pieces(text, 7)), []) == whole.encode_ordinary(text)


def test_packing_keeps_every_id(docs, texts, spark):
    ids = docs.select("doc_id", bpe.Tokenizer(spark, RANKS).encode(docs.text).alias("ids")).cache()
    parts = {}
    for r in packing.pack(ids, 64, pad=7).collect():
        assert len(r.input_ids) == len(r.position_ids) == 64 and set(r.input_ids[r.cu_seqlens[-1]:]) <= {7}
        for segment, a, b in zip(r.segments, r.cu_seqlens, r.cu_seqlens[1:]):
            assert r.position_ids[a:b] == list(range(b - a))
            parts.setdefault(segment.doc_id, []).append((segment.start, r.input_ids[a:b]))
    for r in ids.collect():
        assert sum((p for _, p in sorted(parts.get(r.doc_id, []))), []) == np.frombuffer(r.ids, "<u4").tolist()


def test_best_fit_takes_the_tightest_bin():
    assert packing.best_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10) == [[0, 2], [1, 3, 4]]
    sizes = np.random.default_rng(1).integers(1, 101, 500)
    bins = packing.best_fit_decreasing(sizes, 100)
    assert sorted(i for b in bins for i in b) == list(range(500)) and max(sizes[b].sum() for b in bins) <= 100


def test_toxicity_of_held_out_documents(spark):
    """Made-up insults in an invented language, learned from labels."""
    choose = random.Random(5)
    rows = []
    for i in range(900):
        words = invented(i % 50, 60).split()
        toxic = i % 3 == 0
        for _ in range(4 * toxic):
            words.insert(choose.randrange(60), choose.choice(["grobnak", "grobnaks", "zurvelish", "idiot"]))
        rows.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = toxicity.fit_toxicity(table.select("doc_id", "text"), table.where("doc_id < 700").select("doc_id", "toxic"))
    unseen = model.score(table.where("doc_id >= 700").withColumn("features", table.toxic)).collect()
    assert sum(r.predicted == r.toxic for r in unseen) >= 0.95 * len(unseen)
    odd = model.score(spark.createDataFrame([(1, None), (2, "")], "doc_id bigint, text string")).collect()
    assert all(0 <= r.score < 0.5 and r.predicted == 0 for r in odd)


def test_empty_tables(spark, docs):
    none = docs.where("false")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert similarity.similar_documents(none).isEmpty()
    assert repeats.remove_repeats(none).isEmpty()
    assert decontamination.find_benchmark_items(none, benchmark).isEmpty()
    assert decontamination.find_benchmark_items(docs, benchmark).isEmpty()
    assert quality.judge(quality.text_measures(none)).isEmpty()


def test_items_of_few_shingles_are_always_found():
    # Made up: each text holds one item of five to eight words among others.
    items = [" ".join(f"i{i}w{w}" for w in range(5 + i % 4)) for i in range(4000)]
    texts = [" ".join([*(f"a{i}w{w}" for w in range(20)), item, *(f"b{i}w{w}" for w in range(20))]) for i, item in enumerate(items)]
    index = decontamination.ItemIndex(list(range(len(items))), items)
    found = {}
    for first, data, offsets in text_chunks(pa.array(texts, pa.large_string())):
        found |= {(first + text, item): share for (text, item), share in index.search(data, offsets).items()}
    assert found == {(i, i): 1.0 for i in range(len(items))}


def test_toxicity_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(1, "some text", 5), (2, None, 6)], "doc_id bigint, text string, score int")
    for labels in ([], [(1, 0)]):
        model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int"))
        assert {(r.doc_id, r.score, r.predicted) for r in model.score(docs).collect()} == {(1, 0.0, 0), (2, 0.0, 0)}


def test_scans_of_texts_decode_small_batches(spark):
    """A scan holds as many texts at once as a Python worker gets."""
    staging.text_session(spark.range(1))
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
