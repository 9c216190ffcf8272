"""Text operators against brute force, on small made-up rows with odd cases."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from wxarchive.llm import chat, licenses, mixing, nearest, pieces, quality_model, quality_rules, simhash, tasks, token_files, warc

DOCS = "doc_id long, text string, source string, size string"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: empty, blank, repeated, very long, with signs and in several scripts."""
    rng = random.Random(3)
    vocabulary = ["river", "Straße", "été", "stone,", "don't", "x_1", "2½", "漢字", "😀", "end."]
    prose = [" ".join(rng.choices(vocabulary, k=rng.randrange(1, 120))) for _ in range(40)]
    return [None, "", " \t\n", "one", *prose, prose[0], prose[1] + " more", "a b c d e f g h " * 3, "line one\nline one\n\nline one \n#$%",
            "\x00<s>▁ <|endoftext|x>\x1c\x85 a　b", "word " * 30_000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts under ids, one repeated row, one without an id, and a column named like a result."""
    rows = [(i, t, ["a", "b", None][i % 3], "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, "no id", "b", "clash")], DOCS).cache()


def test_measures_match_brute_force(docs, texts):
    got = {r.doc_id: r for r in quality_rules.measures(docs).where("doc_id is not null").collect()}
    for i, text in enumerate(texts):
        words, lines = _words(text), [x for x in (text or "").split("\n") if _words(x)]
        spots = defaultdict(list)
        for k in range(len(words) - 7):
            spots[tuple(words[k:k + 8])].append(k)
        covered = {k + j for v in spots.values() if len(v) > 1 for k in v for j in range(8)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert tuple(got[i][c] for c in quality_rules.MEASURES) == expected


def test_cascade_gives_the_verdict_of_all_rules(docs):
    judged = quality_rules.judge(docs)
    rejects = F.lit(False)
    for rule in quality_rules.standard_rules():
        rejects = rejects | rule.rejects
    assert judged.where(F.col("kept") != ~(F.col("base_failed") | rejects)).count() == 0
    assert judged.where("kept").count() == judged.where("rejected_by is null").count() > 0
    passed = quality_rules.passing(docs)
    assert passed.columns == docs.columns
    assert passed.exceptAll(judged.where("kept").select(docs.columns)).count() == 0
    assert passed.count() == judged.where("kept").count()


def test_repeated_words_are_counted_after_earlier_rules(spark, monkeypatch):
    """With repeated words last in the order, the other rules filter below that measure in the plan."""
    monkeypatch.setattr(quality_rules, "order_rules", lambda sample, rules: sorted(rules, key=lambda r: r.name == "repeated words"))
    texts = spark.createDataFrame([(1, "one two three"), (2, " ".join(f"word{i}" for i in range(30)))], "doc_id long, text string")
    passed = quality_rules.passing(texts)
    assert [r.doc_id for r in passed.collect()] == [2]
    plan = passed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("n_repeat_words") < plan.index("xxhash64") < plan.rindex("Filter")


def test_simhash_groups_match_all_pairs(docs, texts):
    prints = [simhash.fingerprint(t or "") for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = [r for r in simhash.near_duplicates(docs).collect() if r.doc_id is not None]
    assert len(rows) == len(texts) + 1
    assert all((r.fingerprint, r.component_id) == (f"{prints[r.doc_id]:016x}", root[r.doc_id]) for r in rows)


def test_one_document_of_each_group_stays(spark):
    """Made-up texts whose ids are missing, repeated or shared by different texts."""
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(30)) for name in "abcd")
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c), (None, d), (7, d), (None, None)]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([(1, a), (2, b), (None, c), (7, d), (None, None)], key=str)


def test_near_links_in_split_groups(spark, monkeypatch):
    rng = random.Random(9)
    centre = [rng.getrandbits(64) for _ in range(6)]
    near = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for c in centre for _ in range(40)}
    frame = spark.createDataFrame([(simhash._signed(p),) for p in near], "fingerprint long")
    whole = simhash.connected_components(simhash.near_links(frame, 4)).collect()
    monkeypatch.setattr(simhash, "GROUP", 5)
    assert sorted(simhash.connected_components(simhash.near_links(frame, 4)).collect()) == sorted(whole)
    label = dict(whole)
    signed = {simhash._signed(p): p for p in near}
    assert all(label[a] == label[b] for a in signed for b in signed if a != b and (signed[a] ^ signed[b]).bit_count() <= 4)


def test_mix_reaches_targets_and_repeats(docs):
    mixed = mixing.mix_sources(docs.where("length(text) < 10000")).cache()
    by_source = mixed.groupBy("source").agg(
        F.first("target").alias("target"), F.sum(F.col("repeats") * F.col("size")).alias("taken"), F.max("size").alias("largest")).collect()
    assert all(abs(r.taken - r.target) <= r.largest for r in by_source)
    assert mixed.agg(F.max("repeats")).first()[0] <= 2 and mixed.count() == docs.where("length(text) < 10000").count()
    again = mixing.mix_sources(docs.where("length(text) < 10000").repartition(7))
    assert sorted(map(str, again.select("doc_id", "repeats").collect())) == sorted(map(str, mixed.select("doc_id", "repeats").collect()))


def test_water_filling_matches_iteration(spark):
    rng = random.Random(2)
    sizes = [(f"s{i:02d}", rng.randrange(1, 1000)) for i in range(30)]
    weights = [(3.0, 1.0, 2.0)[i % 3] for i in range(30)]
    left, target = set(range(30)), {}
    while True:
        level = (1.5 * sum(s for _, s in sizes) - sum(target.values())) / sum(weights[i] for i in left)
        full = {i for i in left if level * weights[i] > 2 * sizes[i][1]}
        if not full:
            break
        target |= {i: 2.0 * sizes[i][1] for i in full}
        left -= full
    target |= {i: level * weights[i] for i in left}
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()}
    assert all(got[sizes[i][0]] == pytest.approx(t) for i, t in target.items())


def test_token_files_round_trip(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    written = token_files.write_token_files(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), path)
    for i, row in enumerate(sorted(token_files.read_token_counts(written).collect())):
        ids = np.array(tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [2], "<u4")
        assert tuple(row) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert token_files.read_token_counts(token_files.write_token_files(docs, path)).where("doc_id is null").count() == 1


def test_sentencepiece_parity_and_decoding(docs, texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    reference = SentencePieceProcessor(model_file=path)
    encoded = pieces.encode_texts(docs, path).where("doc_id is not null").cache()
    assert all(r.verified and r.restored and r.ids == reference.encode(texts[r.doc_id] or "") for r in encoded.collect())
    decoded = {r.doc_id: r.text for r in pieces.decode_ids(encoded, path).collect()}
    assert all(decoded[i] == (t or "").replace("▁", " ") for i, t in enumerate(texts))


def test_archives_store_each_payload_once(spark):
    pages = [(1, "http://a.example/ x\r\ny", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c.example", None), (4, "http://d.example", ""),
             (5, "http://e.example", "\r\n\r\nWARC/1.1\r\n"), (5, "http://e.example", "\r\n\r\nWARC/1.1\r\n"), (None, None, "alone")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = warc.write_archives(frame, "page_id", "url", "html")
    records = warc.read_archives(warc.write_deduplicated(warc.resolve_revisits(index))).collect()
    kinds = sorted((r.key or 0, r.record_type, r.refers_to, r.payload_bytes) for r in records)
    assert kinds == sorted([(0, "response", None, 5), (1, "revisit", 2, 9), (2, "response", None, 9), (3, "revisit", 4, 0), (4, "response", None, 0),
                            (5, "response", None, 14), (5, "revisit", 5, 14)], key=lambda k: (k[0], k[1]))
    short = warc.resolve_revisits(index, min_bytes=10).where("refers_to is not null")
    assert [r.key for r in short.collect()] == [5]


def test_conversations_read_back_exactly(spark):
    """Made-up turns that hold the template's own strings and escapes."""
    rows = [(1, 2, "assistant", "<|end|>\\"), (1, 0, "user", "<|start|>a<\\|"), (1, 1, "user", None), (1, 3, "assistant", "ok\\\\<"), (2, 0, None, ""),
            (None, 0, "assistant", "x<|next|>")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in formatted.collect():
        turns = [(role or "", text or "") for c, t, role, text in sorted((x for x in rows if x[0] == r.conversation), key=lambda x: x[1])]
        assert chat.parse(r.text) == turns
        assert chat.under_loss(r.text, r.loss_mask) == "".join(t for role, t in turns if role == "assistant")
        assert sum(run.chars for run in r.loss_mask) == len(r.text)


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(300, 8)).round(1).tolist()
    vectors[7:60] = [vectors[7]] * 53
    rows = [(i, v) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 8), (902, [None] * 8), (903, [1.0, 2.0]), (None, vectors[0])]
    ready = nearest.quantized(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    whole = {r.vec_id: r.vector + [0] * (8 - len(r.vector)) for r in ready.collect()}
    assert set(whole) == {*range(300), 903}
    expected = []
    for q in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted(map(tuple, nearest.top_inner_products(ready, F.col("vec_id") % 50 == 0).collect())) == expected
    assert nearest.top_inner_products(ready.limit(0), F.lit(True)).count() == 0
    assert nearest.top_inner_products(ready.where("vec_id < 3"), F.lit(True)).count() == 6


def test_license_notices_with_gaps(spark):
    """Made-up documents around real notices, one of them with a word changed."""
    notice = licenses.NOTICES["MIT text"]
    rows = [(1, "Intro. Released under the MIT License. End"), (2, notice.replace("charge", "cost")), (3, "The MIT campus"), (4, None), (5, "")]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == {1, 2}
    assert rows[0][1][found[1].start:found[1].end] == "Released under the MIT License" and found[1].coverage == 1.0
    assert found[2].license == "MIT text" and 0.95 < found[2].coverage < 1.0 and found[2].start == 0


def test_each_notice_with_a_word_changed():
    """Real notices inside made-up sentences; a changed name or version may leave the license open, never the notice."""
    known = licenses.NoticeIndex(licenses.templates())
    for notice in licenses.NOTICES.values():
        words = notice.split()
        for i in range(len(words)):
            text = " ".join(["Intro here.", *words[:i], "changed", *words[i + 1:], "Further on."])
            found = licenses.find_notices(text, known)
            assert found and max(end - start for _, _, start, end in found) >= 0.6 * len(notice), text
    assert licenses.find_notices("Released under an MIT License", known) == [("MIT", 0.8, 0, 29)]


def _common(a, b):
    """Length of the longest common subsequence, by the textbook table."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def test_index_and_band_lose_no_notice():
    """Real notices in made-up words, with words missing or changed and one put in between, against aligning every notice everywhere."""
    index, rng = licenses.NoticeIndex(licenses.NOTICES.items()), random.Random(8)
    for round_ in range(4 * len(index.notices)):
        notice = index.notices[round_ % len(index.notices)]
        words = list(notice.words)
        for at in rng.sample(range(len(words)), notice.spare):
            words[at] = rng.choice(["changed", ""])
        words.insert(rng.randrange(len(words)), "between")
        words = [w for w in ["one", "two", "the", *words, "license", "three"] if w]
        found = {k for k, begins in index.candidates(words).items() for begin in begins
                 if any(licenses.find_near(index.notices[k], words, begin, 2 * index.notices[k].drift))}
        assert found == {k for k, n in enumerate(index.notices) if _common(n.words, words) >= n.need}, words


def test_similar_licenses_are_told_apart():
    known = licenses.NoticeIndex(licenses.templates())
    header = licenses.NOTICES["GPL header"]
    cases = {
        header: "GPL header", header.replace("GNU", "GNU Affero"): "AGPL header", header.replace("GNU", "GNU Lesser"): "LGPL header",
        "Creative Commons Attribution-NonCommercial 4.0 International License": "CC-BY-NC-4.0",
        "Released under the BSD License": "BSD", "Released under the Unheard License": licenses.UNKNOWN,
    }
    for text, name in [*cases.items(), *((text, name) for name, text in licenses.templates())]:
        assert [(found[0], found[1] >= 0.8) for found in licenses.find_notices(text, known)] == [(name, True)]


def test_classifier_on_held_out_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    model = quality_model.train(docs, labels, ~held_out)
    judged = quality_model.score_documents(docs.where(held_out), model).join(labels, "doc_id").select("score", "quality").toPandas()
    right = (judged.score >= 0.7) == (judged.quality == 1)
    assert right.mean() >= 0.93
    assert (judged.score[judged.quality == 1] >= 0.7).mean() >= 0.95


def test_classifier_keeps_clean_documents_after_rules(spark, scratch):
    """Made-up prose; most labelled documents are bad ones that an earlier step has removed."""
    rng = random.Random(5)
    vocabulary = ["river", "stone", "window", "evening", "letter", "garden", "slowly", "bridge", "and", "the", "under", "music"]
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(40, 200)))) for i in range(600)]
    labels = [(i, 1) for i in range(300)] + [(i, 0) for i in range(1000, 1600)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    clean = spark.createDataFrame(rows, "doc_id long, text string")
    assert corpus_pipeline.apply_quality_classifier(spark, clean, scratch).count() >= 0.98 * len(rows)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    path = os.environ["TOKENIZER_DIR"]
    assert quality_rules.judge(none).count() == quality_rules.passing(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert token_files.read_token_counts(token_files.write_token_files(none, f"{path}/byte_bpe_50k.json")).count() == 0
    assert pieces.encode_texts(none, f"{path}/piece_bpe_32k.model").count() == 0
    assert licenses.scan_licenses(none).count() == 0
    assert warc.read_archives(warc.write_deduplicated(warc.resolve_revisits(warc.write_archives(none, "doc_id", "source", "text")))).count() == 0
    model = quality_model.train(none, spark.createDataFrame([], "doc_id long, quality int"), F.lit(True))
    assert quality_model.score_documents(none, model).count() == 0


def test_python_gets_long_texts_in_small_batches(spark):
    rows = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("ab"), 5000).alias("text"))
    sizes = tasks.map_batches(rows, lambda batches: (pa.record_batch({"rows": [b.num_rows], "bytes": [b.nbytes]}) for b in batches), "rows long, bytes long")
    got = sizes.agg(F.sum("rows"), F.max("bytes")).first()
    assert got[0] == 4000 and got[1] < 5_000_000


def test_pipeline_keeps_columns_of_any_name(spark, scratch, monkeypatch):
    """Made-up prose with odd rows, in a table whose further columns are named like results of the stages."""
    rng = random.Random(12)
    vocabulary = ["river", "stone", "window", "evening", "letter", "garden", "slowly", "bridge", "and", "the", "under", "music"]
    prose = [" ".join(rng.choices(vocabulary, k=rng.randrange(40, 200))) for _ in range(300)]
    clashing = ["score", "n_words", "kept", "size", "repeats", "target", "rejected_by", "good", "a.b", "_copy", "_row"]
    rows = [(i, text, rng.choice(["a", "b", None]), *[f"{c} {i}" for c in clashing]) for i, text in enumerate([None, "", *prose])]
    table = spark.createDataFrame(rows + rows[5:9], f"doc_id long, text string, source string, {', '.join(f'`{c}` string' for c in clashing)}")
    table.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1) for i in range(300)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.schema.names == table.schema.names
        found = {tuple(r) for r in docs.collect()}
        assert found <= set(rows) and len(found) >= 200, name
    encoded = corpus_pipeline.run(spark, scratch)
    assert encoded.count() >= 200 and encoded.where("not verified or not restored").count() == 0
    spark.createDataFrame([], table.schema).write.parquet(f"{scratch}/none/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/none/labels.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0


def test_near_duplicates_shuffle_texts_once(spark):
    texts = spark.createDataFrame([(i, f"text {i % 3} of a few words") for i in range(20)], "doc_id long, text string")
    frame = corpus_pipeline.drop_near_duplicates(spark, texts, "")
    assert len(frame.collect()) == 3
    plan = frame._jdf.queryExecution().executedPlan().toString()
    final = plan[:plan.index("== Initial Plan ==")]
    assert len(re.findall(r"[^d]Exchange hashpartitioning\(_row", final)) == 1


def test_rules_that_reject_most_per_cost_come_first(docs):
    """Costs made up for the test, rejections counted; reading the sample costs 1 by itself."""
    measured = quality_rules.measures(docs)
    rules = [quality_rules.Rule("dear", F.col("n_words") < 5), quality_rules.Rule("useless", F.lit(False)), quality_rules.Rule("cheap", F.col("n_words") < 3)]
    costs = iter([9.0, 1.0, 11.0, 1.5, 1.5])
    ordered = quality_rules.order_rules(measured, rules, lambda sample, rejects: (next(costs), sample.where(rejects).count()))
    assert [r.name for r in ordered] == ["cheap", "dear", "useless"]
    first = quality_rules.cascade(measured, ordered).groupBy("rejected_by").count().collect()
    counts = dict(map(tuple, first))
    assert counts["cheap"] == measured.where("n_words < 3").count() and counts["dear"] == measured.where("n_words between 3 and 4").count()


def test_conversation_digests_match_plain_python(spark):
    """A made-up conversation full of control strings, one with odd roles and texts, and an empty table."""
    tricky = "\\### Assistant: </turn> ok <|end|> <\\|next|>"
    rows = [(-7, 0, "user", tricky), (-7, 1, "assistant", tricky), (-7, 2, "assistant", None), (8, None, "assistant", "é😀"), (8, 3, None, ""), (8, 3, None, "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    digest = lambda text: __import__("hashlib").sha256(text.encode()).hexdigest()
    found = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(turns)).collect()}
    for key in (-7, 8):
        own = [(role or "", text or "") for c, _, role, text in rows if c == key]
        learned = "".join(text for role, text in own if role == "assistant")
        assert tuple(found[key])[1:5] == (len(own), digest("".join(f"{r}\n{t}\n" for r, t in own)), len(learned), digest(learned))
    assert chat.conversation_digests(chat.format_conversations(turns.limit(0))).count() == 0


def test_only_visited_blocks_are_sent(spark):
    """Made-up clusters far apart: most queries are settled within their own."""
    rng = np.random.default_rng(5)
    centres = rng.integers(-900, 900, (8, 6))
    vectors = [(i, (centres[i % 8] + rng.integers(-3, 4, 6)).tolist()) for i in range(400)]
    frame = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    sent, visited = [], nearest.visited

    def counting(blocks, visits):
        sent.append((visited(blocks, visits).count(), blocks.count()))
        return visited(blocks, visits)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(nearest, "visited", counting)
        found = nearest.top_inner_products(frame, F.col("vec_id") == 0).collect()
    scores = sorted((-sum(a * b for a, b in zip(vectors[0][1], v)), i) for i, v in vectors[1:])[:5]
    assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"])] == [(i, -s) for s, i in scores]
    assert all(some < all_ / 2 for some, all_ in sent)
