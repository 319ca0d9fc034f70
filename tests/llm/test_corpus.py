"""Corpus operators on small made-up rows, against brute force, round trips and held-out rows."""

from __future__ import annotations

import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quintal.llm import (
    chat_format,
    decontamination,
    exact_dedup,
    id_coder,
    language_id,
    personal_data,
    quality,
    sharding,
    similar_documents,
    subword,
    token_files,
)
from quintal.llm.storage import RunTables

DOCS = "doc_id long, text string, node string, n long"
WORDS = [a + b for a in "bakedofimu" for b in ("ran", "tel", "sim", "por", "lun")]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, ties, repeated and null ids, and null, empty and long texts."""
    base = prose(1, 200)
    near = base.replace(base.split()[50], "changed", 1)
    return [(1, base), (2, base.upper()), (3, near), (3, near), (4, prose(2, 200)), (5, None), (6, ""), (7, " \n"),
            (8, "one"), (9, "One"), (None, prose(3, 50)), (None, None), (10, prose(4, 30_000)), (11, "a b c d")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1) for i, t in texts], DOCS)


@pytest.fixture()
def tables(spark):
    return RunTables(spark, "test")


@pytest.fixture()
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_copies_keep_the_largest_id(docs, tables, spark):
    index = exact_dedup.DigestIndex(spark, os.path.join(tables.path, "index"), buckets=2)
    rows = index.add(docs, tables).collect()
    assert {r["doc_id"]: r["keep_id"] for r in rows if r["doc_id"]} == {
        1: 2, 2: 2, 3: 3, 4: 4, 5: 6, 6: 6, 7: 7, 8: 9, 9: 9, 10: 10, 11: 11}
    assert sum(r["kept"] for r in rows) == 9
    later = spark.createDataFrame([(20, "ONE", "", 1), (21, "new", "", 1)], DOCS)
    kept = exact_dedup.drop_repeated_texts(later, index, RunTables(spark, "test")).collect()
    assert [(r["doc_id"], r["n"]) for r in kept] == [(21, 1)]


def test_a_repeated_batch_keeps_its_documents(docs, tables, spark):
    index = exact_dedup.DigestIndex(spark, os.path.join(tables.path, "Index"), buckets=2)
    first = index.add(docs, tables, batch="monday")
    want = sorted(map(str, first.collect()))
    again = index.add(docs, RunTables(spark, "test"), batch="monday")  # as after a run that failed once its texts were stored
    assert sorted(map(str, again.collect())) == want
    assert index.add(docs, RunTables(spark, "test"), batch="tuesday").where("kept").count() == 0
    other = exact_dedup.DigestIndex(spark, os.path.join(tables.path, "index"), buckets=2)
    assert other.read().count() == 0 < index.read().count()


def test_exact_dedup_of_an_empty_table(nothing, tables, spark):
    assert exact_dedup.DigestIndex(spark, os.path.join(tables.path, "index")).add(nothing, tables).count() == 0


def test_similar_documents_equal_brute_force(spark, tables):
    draw, rows = random.Random(5), []
    for family in range(12):
        words = prose(100 + family % 9, 60).split()
        for _ in range(8):
            own = list(words)
            for _ in range(draw.randrange(4)):
                own[draw.randrange(60)] = draw.choice(WORDS)
            rows.append((len(rows), " ".join(own[:draw.choice([60, 60, 57, 3, 0])])))
    sets = {}
    for i, text in rows:
        w = text.split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    label = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0]
    for _ in sets:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    found = similar_documents.find_similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), tables)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}


def test_similar_documents_with_odd_rows(docs, tables, nothing, spark):
    found = {(r["doc_id"], r["component_id"]) for r in similar_documents.find_similar_documents(docs, tables).collect()}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (9, 8), (None, None)} <= found
    assert similar_documents.find_similar_documents(nothing, RunTables(spark, "test")).count() == 0


def test_personal_data_and_what_reveals_it(spark, tables, nothing):
    # All addresses, numbers and names here are made up.
    rows = [(k, f"{prose(k, 20)} Zorro {prose(90 + k, 2)} write to zed@mail.example now {prose(50 + k, 20)}") for k in range(6)]
    rows += [(100 + k, prose(200 + k, 60)) for k in range(60)]
    rows += [(200, "ip 10.0.0.1, 300.1.1.1; card 4111 1111 1111 1111; call +1 (555) 010-9999"), (201, None)]
    data = spark.createDataFrame(rows, "doc_id long, text string")
    found = personal_data.find_personal_data(data, tables)
    got = {r["doc_id"]: r for r in found.collect()}
    assert [s["kind"] for s in got[200]["base"]] == ["ip", "card", "phone"]
    assert got[201]["base"] == [] and got[150]["revealing"] == []
    text = dict(rows)[0]
    assert "zorro" in {text[s["start"]:s["end"]].lower() for s in got[0]["revealing"]}
    clean = {r["doc_id"]: r["text"] for r in personal_data.redacted_documents(data, found).collect()}
    assert "zed@" not in clean[0] and "Zorro" not in clean[0] and clean[150] == dict(rows)[150] and clean[201] is None
    assert personal_data.find_personal_data(nothing, RunTables(spark, "test")).count() == 0


def revealing_terms(spark, texts: list[str]) -> list[set[str]]:
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["revealing"] for r in
             personal_data.find_personal_data(data, RunTables(spark, "test")).collect()}
    return [{t[s["start"]:s["end"]].lower() for s in found[k]} for k, t in enumerate(texts)]


def test_a_fixed_footer_reveals_whose_number_it_holds(spark):
    # The names and the number are made up.
    letters = [f"{prose(k, 20)} with kind regards from all of us here Zorro call +1 (555) 010-9999 on any working day between nine and five" for k in range(8)]
    marked = revealing_terms(spark, letters + [prose(100 + k, 40) for k in range(60)])
    assert all("zorro" in terms for terms in marked[:8]) and not any(marked[8:])
    copies = revealing_terms(spark, letters[:2] * 4 + [prose(100 + k, 40) for k in range(60)])
    assert not any(copies)


def test_a_name_far_from_the_number_reveals_it(spark):
    # The names and the number are made up.
    letters = [f"Zorro Émile {prose(k, 80)} call +1 (555) 010-9999 {prose(50 + k, 9)}" for k in range(8)]
    marked = revealing_terms(spark, letters + [prose(100 + k, 40) for k in range(60)])
    assert all(terms == {"zorro", "émile", "call"} for terms in marked[:8]) and not any(marked[8:])


def test_shards_are_even_and_slots_have_no_gaps(docs, tables, spark, nothing):
    rows = [(k, prose(k % 40, 5 + k % 60)) for k in range(3000)]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), tables, shards=7).collect()
    for shard in range(7):
        own = [r for r in found if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(r["size"] for r in found) / 7) < 1000
    assert sharding.shard_documents(docs, RunTables(spark, "test")).count() == docs.count()
    assert sharding.shard_documents(nothing, RunTables(spark, "test")).count() == 0


def test_chat_round_trip_with_attachments(spark):
    hostile = r"a\|b <|end|> <|turn|>user<|says|>\\"  # made up to imitate control strings
    rows = [(1, 1, "assistant", [("text", hostile, None, None, None, None, None)]),
            (1, 0, "user", [("image", None, "cat.png", 56, 28, None, None), ("text", hostile, None, None, None, None, None),
                            ("audio", None, "a.wav", None, None, 2.0, None)]),
            (2, 0, None, None), (2, None, "assistant", [("text", None, None, None, None, None, None)])]
    turns = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{chat_format.PART}>")
    formatted = chat_format.format_conversations(turns)
    assert [(a["number"], a["ref"], a["tokens"]) for a in formatted.where("conv_id = 1").first()["attachments"]] == [
        (1, "cat.png", 2), (2, "a.wav", 50)]
    back = {r["conv_id"]: r for r in chat_format.read_back(formatted).collect()}
    assert back[1]["learned"] == hostile and back[1]["turns"][1]["text"] == hostile
    assert back[1]["turns"][0]["text"] == f"<|image 1|>{hostile}<|audio 2|>"
    assert [t["role"] for t in back[2]["turns"]] == ["assistant", ""]
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


def test_merge_dropout_restores_every_text():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    table = subword.MergeTable.load(file)
    column = pa.array(["", None, " a  b ", "▁ mark", "日本 😀\n\t", "x" * 500, "the same words the same words", prose(1, 300)])
    plain = subword.MergeDropout(table, 0.0).encode(column)
    import sentencepiece
    assert plain.to_pylist()[-1] == sentencepiece.SentencePieceProcessor(model_file=file).encode(prose(1, 300))
    varied = [subword.MergeDropout(table, 0.3, seed).encode(column) for seed in (1, 2, 1)]
    assert varied[0] == varied[2] and varied[0] != varied[1]
    assert all(subword.decode(v, table).to_pylist() == [t or "" for t in column.to_pylist()] for v in varied)


def test_merge_dropout_varies_a_word_from_place_to_place():
    table = subword.MergeTable.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    spelt = [b"".join(b"|" + table.pieces[k] for k in ids).split(b"| ")[1:] for ids in subword.MergeDropout(table, 0.1).encode(
        pa.array(["international " * 500, "international " * 499 + "end"])).to_pylist()]
    assert len(set(spelt[0])) > 20
    assert sum(a != b for a, b in zip(*spelt, strict=False)) > 100


def test_remembered_words_keep_their_ids(monkeypatch):
    table = subword.MergeTable.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    columns = [pa.array([prose(k, 200), prose(k % 3, 50), "日本 " + "y" * 90]) for k in range(6)]
    fresh = [subword.MergeDropout(table, 0.2, 1).encode(c) for c in columns]
    one = subword.MergeDropout(table, 0.2, 1)
    assert [one.encode(c) for c in columns] == fresh
    monkeypatch.setattr(subword, "KNOWN_POINTS", 500)
    one = subword.MergeDropout(table, 0.2, 1)
    assert [one.encode(c) for c in columns] == fresh


def test_benchmark_passages_with_edits(spark, docs, nothing):
    item = prose(70, 30)
    edited = item.replace(item.split()[9], "Q", 1).upper()
    rows = [(1, f"{prose(1, 50)}. {item}! {prose(2, 50)}"), (2, f"{prose(3, 50)} {edited} {prose(4, 9)}"), (3, prose(5, 300)), (4, None)]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id long, text string")
    found = decontamination.find_benchmark_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {r["doc_id"]: [(h["item_id"], h["edits"] > 0) for h in r["hits"]] for r in found.collect()} == {
        1: [(7, False)], 2: [(7, True)], 3: [], 4: []}
    assert decontamination.find_benchmark_passages(docs, benchmark).where("size(hits) > 0").count() == 0
    assert decontamination.find_benchmark_passages(nothing, benchmark).count() == 0


def test_id_coder_round_trip():
    draw = np.random.default_rng(3)
    for n, top in ((1, 1), (100, 1 << 16), (5000, 7), (4096, 50_000), (3000, 70_001), (2100, 1 << 32)):
        ids = draw.integers(0, top, n)
        blocks = id_coder.encode_blocks(ids, 1024)
        sizes = np.diff(np.append(np.arange(0, n, 1024), n))
        assert (id_coder.decode_blocks(blocks, sizes) == ids).all()
        assert (id_coder.decode_blocks(blocks[-1:], sizes[-1:]) == ids[-sizes[-1]:]).all()


def test_id_coder_learns_how_often_ids_occur():
    shares = 1 / np.arange(1, 1501)
    shares /= shares.sum()
    ids = np.random.default_rng(5).choice(1500, 200_000, p=shares)
    blocks = id_coder.encode_blocks(ids, 1 << 20)
    assert (id_coder.decode_blocks(blocks, np.array([len(ids)])) == ids).all()
    assert 8 * sum(map(len, blocks)) < 1.1 * len(ids) * -(shares * np.log2(shares)).sum()


def test_coding_ids_takes_little_more_than_sorting_them():
    ids = np.random.default_rng(6).zipf(1.3, 1 << 19) % 50_000
    start = time.process_time()
    for _ in range(5):
        np.argsort(ids, kind="stable")
    sorting = (time.process_time() - start) / 5
    start = time.process_time()
    blocks = id_coder.encode_blocks(ids, token_files.BLOCK_IDS)
    sizes = np.diff(np.append(np.arange(0, len(ids), token_files.BLOCK_IDS), len(ids)))
    assert (id_coder.decode_blocks(blocks, sizes) == ids).all()
    assert time.process_time() - start < 25 * sorting


def test_token_files_give_back_all_ids(spark, docs, texts, tables):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, os.path.join(tables.path, "ids"), file)
    found = token_files.read_token_files(spark, os.path.join(tables.path, "ids")).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(file)
    want = [(i or 0, zlib.crc32(np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4").tobytes()))
            for i, t in texts]
    assert sorted((r["doc_id"] or 0, r["ids_crc32"]) for r in found) == sorted(want)
    assert [r["start"] for r in found] == [sum(r["n_tokens"] for r in found[:k]) for k in range(len(found))]


def test_languages_of_unseen_texts(spark, docs, nothing):
    letters = {"aa": "abcde", "bb": "defgh"}
    rows = [(k, "".join(random.Random(k).choices(letters[lang] + " ", k=200)), lang)
            for k in range(40) for lang in letters]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    profiles = language_id.learn_profiles(table.where("doc_id < 20"))
    found = language_id.identify(table.where("doc_id >= 20"), profiles)
    assert found.where("lang = lang_pred").count() == 40
    odd = {r["doc_id"]: r["lang_pred"] for r in language_id.identify(docs, profiles).collect()}
    assert odd[5] == odd[6] == odd[7] == "und" != odd[8]
    assert language_id.identify(nothing, profiles).count() == 0
    assert language_id.learn_profiles(nothing.withColumn("lang", F.lit(None).cast("string"))).languages == []


def test_quality_of_unseen_texts(spark, docs):
    rows = [(k, prose(k, 60) if k % 2 else prose(k, 60).upper().replace(" ", "!! ")) for k in range(200)]
    described = quality.describe(spark.createDataFrame(rows, "doc_id long, text string"))
    labels = spark.range(100).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("label"))
    model = quality.learn(described, labels)
    scores = {r["doc_id"]: r["score"] for r in quality.score(described, model).collect()}
    assert all((scores[k] > 0.5) == bool(k % 2) for k in range(100, 200))
    assert quality.score(quality.describe(docs), model).where("score BETWEEN 0 AND 1").count() == docs.count()
    untaught = quality.learn(described, labels.limit(0))
    assert {r["score"] for r in quality.score(described, untaught).collect()} == {0.5}
