"""Corpus operators on small tables made for the tests, against brute force or exact round trips."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from snapkeep.llm import (
    embedding_cells,
    language_profiles,
    neighbour_graph,
    piece_tokens,
    preference_chat,
    quality_rules,
    repeated_passages,
    shingle_join,
    source_mixing,
    stages,
    warc_archives,
    word_hashes,
)
from snapkeep.llm.word_text import word_count

DOCS = "doc_id long, text string, source string, n_words int"


@pytest.fixture(scope="module")
def piece_model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=4)) for _ in range(count)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Copies, near copies, a shared passage, a repeated row, and null, empty, blank and very long texts."""
    base, passage = words(200, 1), words(40, 2)
    near = base[:100] + ["changed"] + base[101:]
    texts = [" ".join(base), " ".join(base).upper(), " ".join(near), None, "", " \t\n", "one two", "one  two"]
    texts += [" ".join(words(60, s) + passage + words(60, s + 50)) for s in (10, 11)] + ["x" * 3_000_000 + " y"]
    rows = [(k, t, None if k % 4 == 0 else f"s{k % 3}", 7) for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[9], (None, " ".join(words(50, 99)), "s1", 7)], DOCS)


def test_repeated_passages_match_brute_force(odd_docs):
    rows = odd_docs.collect()
    split = [(r.text or "").encode().split() for r in rows]
    starts = {}
    for d, own in enumerate(split):
        for k in range(len(own) - 34):
            starts.setdefault(tuple(own[k : k + 35]), []).append((d, k))
    gone = {(d, k + i) for places in starts.values() if len(places) > 1 for d, k in places for i in range(35)}
    expected = [
        (r.doc_id, len(own), b" ".join(w for k, w in enumerate(own) if (d, k) not in gone).decode())
        for d, (r, own) in enumerate(zip(rows, split))
    ]
    found = repeated_passages.without_repeated_passages(odd_docs, 35).select("doc_id", "n_words", "kept_text").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))


def test_window_runs_take_little_memory():
    texts = pa.array([" ".join(words(1000, s)) for s in range(400)])
    tracemalloc.start()
    repeated_passages.window_runs(np.arange(len(texts)), texts, 35, 16)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 * texts.nbytes


def test_freed_memory_goes_back_after_each_batch():
    resident = lambda: int(open("/proc/self/statm").read().split()[1]) * os.sysconf("SC_PAGE_SIZE")
    arrays = [np.ones(8000) for _ in range(2000)]
    last, size = np.ones(8000), sum(a.nbytes for a in arrays)
    del arrays
    held = resident()
    assert [part.num_rows for part in word_hashes.text_parts(pa.record_batch([["a b", None]], ["text"]), 0)] == [2]
    assert held - resident() > size / 2 and last.all()


def test_shingle_groups(odd_docs):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(odd_docs).collect()}
    assert found[0][0] == 196 and found[0][1] == found[1][1] == found[2][1] == 0
    assert found[3] == (0, 3) and found[4] == (0, 4) and found[5] == (0, 5)
    assert found[6] == found[7] == (1, 6)
    assert found[8][1] == 8 and found[9][1] == 9 and found[None][1] is None
    assert shingle_join.similar_documents(odd_docs).count() == odd_docs.count()


def test_short_texts_link_with_longer_copies(spark):
    texts = []
    for seed in range(50):
        own = words(15, 1000 + seed)
        texts += [own[:8], own[:9]] if seed % 2 else [own[:13], own]
    docs = spark.createDataFrame([(k, " ".join(own)) for k, own in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in shingle_join.similar_documents(docs).collect()}
    assert found == {k: k - k % 2 for k in range(100)}


def test_links_match_all_pairs(spark):
    """Texts of many sizes with a few words changed, against the similarity of all pairs."""
    rng, texts = random.Random(12), []
    for seed in range(25):
        own = words(rng.randrange(3, 90), 3000 + seed)
        for changes in range(5):
            copy = own[: len(own) - rng.randrange(0, 3)]
            for _ in range(changes // 2):
                copy[rng.randrange(len(copy))] = "new" + str(rng.randrange(3))
            texts.append(copy)
    sets = [{tuple(t[k : k + 5]) for k in range(max(1, len(t) - 4))} for t in texts]
    groups = list(range(len(sets)))
    linked = lambda a, b: 100 * len(a & b) >= 80 * len(a | b)
    for _ in range(6):
        groups = [min(g for g, other in zip(groups, sets) if linked(own, other)) for own in sets]
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_documents(docs).collect()}
    assert found == {k: (len(sets[k]), groups[k]) for k in range(len(texts))}


def test_stages_keep_documents_and_their_columns(spark):
    """Different texts with one id stay, and columns named like a stage's own pass through."""
    names = ["statistics", "copies", "threshold", "taken", "repeat", "n_removed", "kept_text", "n_words", "kept_key", "source_key", "a.b"]
    texts = [" ".join(words(80, seed)) for seed in (1, 2, 3)] + [" ".join(words(80, 3) + ["more"])]
    rows = [(k // 2, text, "s", 0, *range(len(names))) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", "n_chars", *names])
    kept = stages.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.text for r in kept.collect()} >= set(texts[:2]) and kept.count() == 3
    cut = stages.drop_repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns
    assert {r.text for r in cut.collect()} == {*texts[:2], "", "more"}
    mixed = stages.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns and {tuple(r)[4:] for r in mixed.collect()} == {tuple(range(len(names)))}


def test_operators_take_empty_tables(odd_docs, piece_model):
    none = odd_docs.limit(0)
    assert repeated_passages.without_repeated_passages(none, 35).count() == 0
    assert shingle_join.similar_documents(none).count() == 0
    assert piece_tokens.token_digests(none, piece_model).count() == 0
    assert language_profiles.language_prototypes(none, lang_col="source") == {}


def test_tokens_equal_the_library(spark, piece_model):
    library, own = sentencepiece.SentencePieceProcessor(model_file=piece_model), piece_tokens.PieceTokens(piece_model)
    rng = random.Random(4)
    texts = ["".join(rng.choices("abcdet  the,.\n\tÉß梦😀▁19", k=rng.randrange(60))) for _ in range(2000)]
    for text in [*texts, "", " ", " " * 70, "a" * 500, "<s>x</s>"]:
        ids = library.encode(text)
        assert own.encode(text) == ids and own.decode(ids) == library.decode(ids)
    row = piece_tokens.with_token_ids(spark.createDataFrame([(None,), ("",)], "text string"), piece_model).collect()
    assert [r.token_ids for r in row] == [[2], [2]]


def test_token_ids_of_many_texts(spark, piece_model):
    library, own = sentencepiece.SentencePieceProcessor(model_file=piece_model), piece_tokens.PieceTokens(piece_model)
    texts = [" ".join(words(1000, 1))] * 300 + [None, "", " ", "x" * 9_000_000, "a b"]
    own.id_lists(pa.array(texts[:1]))
    tracemalloc.start()
    ids = own.id_lists(pa.array(texts[:300]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * len(ids.values)
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1)
    found = piece_tokens.with_token_ids(rows.filter("id != 303"), piece_model).collect()
    assert all(r.token_ids == [*library.encode(r.text or ""), 2] for r in found) and len(found) == 304
    assert len(piece_tokens.with_token_ids(rows, piece_model).collect()) == 305


def test_word_count(odd_docs):
    for row in odd_docs.select("text", word_count(F.col("text")).alias("n")).collect():
        assert row.n == len((row.text or "").encode().split())


def test_mix_comes_near_targets(spark):
    docs = spark.range(4000).select(
        F.format_string("s%d", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 7)).alias("source"),
        "id",
        (F.col("id") % 50).alias("size"),
    )
    sizes = docs.select(
        source_mixing.source_key(F.col("source")).alias("source_key"),
        source_mixing.document_hash(F.col("id"), F.lit("")).alias("place"),
        "size",
    )
    plan = source_mixing.source_thresholds(sizes, source_mixing.cycled_weights(sizes, (3.0, 1.0, 2.0)))
    taken = source_mixing.copies_taken(F.col("place")) * F.col("size")
    rows = sizes.join(plan, "source_key").groupBy("source_key", "target", "source_size").agg(F.sum(taken).alias("taken"))
    for row in rows.collect():
        assert abs(row.taken - row.target) <= 50 and row.target <= 2 * row.source_size


def test_archives_round_trip(spark, scratch_dir):
    pages = [(k, f"http://x/{k} é", "<p>" + " ".join(words(300, k % 30)) if k % 10 else None) for k in range(200)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc_archives.write_archives(frame, f"file://{scratch_dir}", "2025-01-01T00:00:00Z")
    found = {int(r.id): r for r in warc_archives.read_archives(files).collect()}
    first = {}
    for page_id, _, html in pages:
        kept = first.setdefault(html or "", page_id)
        row = found[page_id]
        assert row.payload_bytes == len((html or "").encode())
        assert (row.record_type, row.refers_to) == (("response", None) if kept == page_id else ("revisit", str(kept)))
        assert row.payload is None if kept != page_id else bytes(row.payload).decode() == (html or "")


@pytest.mark.parametrize("cell", [20, 1000])
def test_embedding_groups_match_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(embedding_cells, "CELL", cell)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    vectors = [(centres[k % 40] + rng.normal(size=16) * 0.05).tolist() for k in range(400)]
    rows = [(k, v, k % 2) for k, v in enumerate(vectors)] + [(400, None, 1), (401, [0.0] * 16, 1), (402, vectors[0], None)]
    rows += [(403, vectors[0], 0), (404, [float("nan")] * 16, 0)]
    found = embedding_cells.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    unit = np.array([np.float32(v) for v in [*vectors, vectors[0]]], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    labels = np.array([k % 2 for k in range(400)] + [0])
    links = ((unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])).sum(axis=1) - 1
    got = {r.vec_id: r for r in found.collect()}
    assert [got[k].n_links for k in [*range(400), 403]] == links.tolist()
    assert all(got[k].n_links == 0 and got[k].kept for k in (400, 401, 402, 404))
    near, component = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :]), np.array([*range(400), 403])
    while (least := np.where(near, component[None, :], 999).min(axis=1)).tolist() != component.tolist():
        component = least
    assert [got[k].component_id for k in [*range(400), 403]] == component.tolist()


def test_search_recall(spark):
    vectors = np.random.default_rng(6).normal(size=(1500, 12))
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbour_graph.nearest_vectors(frame, F.col("vec_id") % 50 == 0, 10).collect()
    hits = 0
    for query in range(0, 1500, 50):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:10].tolist()) & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.9 * 300


def test_search_meets_every_part(spark, monkeypatch):
    """Tables of several parts lose no neighbour, and return no more than was asked for from each part."""
    monkeypatch.setattr(neighbour_graph, "PART", 300)
    vectors = np.random.default_rng(7).normal(size=(900, 8))
    nodes = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "id long, vector array<double>")
    found = neighbour_graph.walk(neighbour_graph.neighbour_graph(nodes), nodes, nodes.filter("id < 20"), 5).collect()
    assert len(found) == 20 * 3 * 5
    for query in range(20):
        best = set(np.argsort(-(vectors @ vectors[query]))[:5].tolist())
        assert best <= {r.other for r in found if r.id == query}


def test_search_follows_links_backwards(spark):
    nodes = spark.createDataFrame([(k, [1.0, k / 10]) for k in range(4)], "id long, vector array<double>")
    graph = spark.createDataFrame([(1, 0, 1.0), (2, 1, 1.02), (3, 2, 1.06)], "id long, other long, score double")
    found = neighbour_graph.walk(graph, nodes, nodes.filter("id = 0")).collect()
    assert sorted(r.other for r in found) == [0, 1, 2, 3]


def test_search_widens_with_the_table():
    assert [neighbour_graph.beam_width(n) for n in (100, 10_000, 90_000, 1_000_000)] == [160, 160, 300, 1000]


def test_languages_are_told_apart(spark):
    rng = random.Random(8)
    text = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))
    rows = [(text("abcde"), "x") for _ in range(20)] + [(text("cdefg"), "y") for _ in range(20)] + [(None, "x"), ("12 34", None)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = language_profiles.predict_language(docs, language_profiles.language_prototypes(docs)).collect()
    assert [r.lang_pred for r in found] == ["x"] * 20 + ["y"] * 20 + ["und", "und"]


def test_emoji_are_no_letters(spark):
    docs = spark.createDataFrame([("abc abd", "x"), ("xyz xyw", "y"), ("😀😀 🎉🎉🎉", None), ("𐐨𐐩𐐪", None)], "text string, lang string")
    found = language_profiles.predict_language(docs, language_profiles.language_prototypes(docs)).collect()
    assert (found[2].lang_pred, found[2].score) == ("und", 0.0) and found[3].lang_pred != "und"
    with_emoji, plain = language_profiles.groups_of("abc 😀 abd🎉"), language_profiles.groups_of("abc abd")
    assert all((a == b).all() for a, b in zip(with_emoji, plain))


def test_quality_rules(spark):
    good = [(" ".join(words(30 + k, k)), 1) for k in range(60)]
    junk = [("### ".join(words(30 + k, k)), 0) for k in range(40)]  # made-up junk
    docs = quality_rules.with_statistics(spark.createDataFrame([*good, *junk, (None, None)], "text string, quality int"))
    scored = docs.withColumn("score", quality_rules.quality_score(*quality_rules.learn_rules(docs))).collect()
    assert all((r.score >= 0.7) == (r.quality == 1) for r in scored if r.quality is not None)
    assert quality_rules.learn_rules(docs.filter("quality = 1"))[1] == []


def test_preference_pairs(spark):
    kind = "pair_id long, turn int, role string, text string"
    # Made-up conversations.
    chosen = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 2, None, None), (2, 0, "user", "a")], kind)
    rejected = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "no"), (2, 0, "user", "a")], kind)
    rows = {(r.pair_id, r.turn): r for r in preference_chat.preference_pairs(chosen, rejected).collect()}
    assert rows[1, 0].prompt == "<|im_start|>user\nhi<|im_end|>\n" and rows[1, 0].chosen is None
    assert "yes" in rows[1, 1].chosen and rows[1, 1].chosen_trained and "no" in rows[1, 1].rejected
    assert rows[1, 2].rejected is None and rows[1, 2].chosen_trained is False
    assert rows[2, 0].prompt and rows[2, 0].chosen is None


def test_only_assistant_messages_are_trained(spark):
    kind = "pair_id long, turn int, role string, text string"
    # Made-up conversations with two messages in one turn.
    chosen = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "yes"), (1, 1, "user", "why")], kind)
    rejected = spark.createDataFrame([(1, 0, "user", "hi"), (1, 1, "assistant", "no")], kind)
    rows = preference_chat.preference_pairs(chosen, rejected).collect()
    trained = {r.chosen: r.chosen_trained for r in rows if r.chosen}
    assert trained == {"<|im_start|>assistant\nyes<|im_end|>\n": True, "<|im_start|>user\nwhy<|im_end|>\n": False}
    assert [(r.rejected, r.rejected_trained) for r in rows if r.rejected] == [("<|im_start|>assistant\nno<|im_end|>\n", True)]
