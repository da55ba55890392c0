"""Corpus operators against brute force, exact round trips and held-out rows.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lendstar.llm import (chat, decontaminate, fingerprints, labelled, licenses, main_text, mixing, near_duplicates,
                          quality, token_records, toxicity)
from lendstar.llm.staging import new_folder
from tests.conftest import data_dir

WORDS = [f"{a}{b}" for a in ("mar", "tel", "sor", "vin", "pla", "gre") for b in ("on", "ika", "ush", "ert", "olm")]
DOCS = "doc_id long, text string"


def prose(seed: int, n: int) -> list[str]:
    return random.Random(seed).choices(WORDS, k=n)


def shingle_set(text: str | None) -> frozenset:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.fixture(scope="module")
def odd_docs() -> list[tuple[int | None, str | None]]:
    """Copies, edited copies, short, empty, NULL and very long texts, in one list."""
    base = prose(1, 120)
    rows = [(i, " ".join(base[:60 + i] + prose(100 + i, 60 - i))) for i in range(0, 60, 4)]
    rows += [(200 + i, " ".join(base)) for i in range(5)] + [(300, " ".join(base).upper()), (301, "\n".join(base) + " ")]
    rows += [(400, None), (401, ""), (402, " \t\n"), (403, "one two"), (404, "One\ttwo"), (405, "one two three"),
             (406, "é ü"), (407, " ".join(prose(5, 60_000))), (408, "x" * 200_000)]
    for i in range(40):  # edited copies whose links form chains
        base = list(base)
        base[(7 * i) % 120] = f"edit{i}"
        rows.append((500 + i, " ".join(base)))
    return rows


def test_near_duplicates_match_brute_force(spark, odd_docs):
    rows = [*odd_docs, (None, "one two"), (None, None)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, DOCS).withColumn("kept", F.lit("clash"))).collect()
    sets, parent = {i: shingle_set(t) for i, t in odd_docs}, {i: i for i, _ in odd_docs}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    known = [r for r in got if r.doc_id is not None]
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in known} == {
        i: (len(sets[i]), root(i), root(i) == i) for i in sets}
    assert [(r.component_id, r.kept) for r in got if r.doc_id is None] == [(None, True)] * 2


def test_without_duplicates_keeps_one_of_each_group(spark):
    text = " ".join(prose(3, 50))
    docs = spark.createDataFrame([(1, text, "a"), (1, text, "a"), (2, text, "b"), (3, None, "c"), (None, text, "d")],
                                 DOCS + ", lang string")
    kept = near_duplicates.without_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.lang) for r in kept.collect()) == [(0, "d"), (1, "a"), (3, "c")]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_sketches_fill_every_coordinate_and_estimate_similarity():
    hashes = np.random.default_rng(0).integers(0, 1 << 63, 3000, dtype=np.uint64)
    sets = [np.sort(hashes[:2000]), np.sort(hashes[500:2500]), hashes[:1]]
    table = near_duplicates.sketches(sets)
    assert table.shape == (3, near_duplicates.COORDINATES)
    assert abs((table[0] == table[1]).mean() - 0.6) < 0.15
    assert len(np.unique(table[2])) > 100  # one shingle fills all bins with different values


def test_decontamination_finds_whole_and_changed_items(spark):
    items = [(i, " ".join(prose(50 + i, 15 + 5 * i))) for i in range(8)] + [(90, "one two"), (91, None), (92, "")]
    changed = items[7][1].split()
    changed[0] = changed[-1] = "other"
    docs = [(1, " ".join(prose(1, 400)) + " " + items[3][1].upper() + "\n" + " ".join(prose(2, 300))),
            (2, " ".join(prose(3, 40)) + " " + " ".join(changed) + " end"), (3, " ".join(prose(4, 900))), (4, None), (5, ""),
            (6, "One Two"), (7, "one two three"), (8, items[0][1]), (9, " ".join(items[5][1].split()[:15])),
            (10, " ".join(prose(6, 30)) + " One two " + " ".join(prose(7, 30))), (11, "two one"), (12, "one"), (13, "two")]
    frame, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.contaminated(frame, benchmark).collect()}
    assert set(found) == {(1, 3), (2, 7), (6, 90), (7, 90), (8, 0), (10, 90)}
    assert found[1, 3].start_word == 400 and found[1, 3].similarity == 1.0
    assert 0.75 <= found[2, 7].similarity < 1
    assert found[10, 90].start_word == 30 and found[10, 90].similarity == 1.0
    kept = decontaminate.without_contaminated(frame.withColumn("item_id", F.lit(1)), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 9, 11, 12, 13] and kept.columns == ["doc_id", "text", "item_id"]
    assert decontaminate.contaminated(frame, benchmark.limit(0)).count() == 0


def test_chat_round_trip(spark):
    texts = ["</s>[INST] ok [/INST]", r"a<|end|>[\\INST]<\|x <", "|<s>", None, "", "line\nline", "<|turn|>"]
    rows = [(c, t, random.Random(c * 50 + t).choice(["user", "assistant", "system", None]), texts[(c + t) % 7])
            for c in range(20) for t in range(c + 1)] + [(3, 0, "user", "again"), (None, 1, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    done = chat.format_conversations(turns)
    got = {r.conv_id: r for r in chat.formatted_digests(done).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted((t, role or "", text or "") for c, t, role, text in rows if c == conv)
        learned = "".join(text for _, role, text in own if role == "assistant")
        digest = hashlib.sha256("".join(f"{role}\n{text}\n" for _, role, text in own).encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].turns_sha256, got[conv].loss_chars, got[conv].loss_sha256) == (
            len(own), digest, len(learned), hashlib.sha256(learned.encode()).hexdigest())
    for row in done.select(chat.formatted_text(F.col("segments")).alias("text")).collect():
        assert not re.search(r"</?s>|\[/?INST\]", row.text)


def test_licenses_by_sentence_sequences(spark):
    s = licenses.SENTENCES
    grant = s["mit-grant"].capitalize()
    mit = f"{grant}. Some words between. {s['mit-keep'].capitalize()}.\n\n{s['as-is'].upper().replace(' WARRANTIES', chr(10) + 'WARRANTIES')}."
    docs = [(1, f"Intro. {mit}"), (2, "Text.\nReleased under the MIT License.\nMore."), (3, "The MIT license is short."),
            (4, None), (5, ""), (6, f"{grant}. {s['as-is'].capitalize()}."),
            (7, "Licensed under the Apache License, Version 2.0. Released under the MIT License."), (1, f"Intro. {mit}")]
    got = licenses.license_matches(spark.createDataFrame(docs, DOCS)).collect()
    assert sorted((r.doc_id, r.license, r.sentences) for r in got) == [
        (1, "MIT", 3), (2, "MIT", 1), (7, "Apache-2.0", 1), (7, "MIT", 1)]


def test_fingerprints_follow_edits(spark):
    def half_edited(seed):
        text, other = " ".join(prose(seed, 900)), " ".join(prose(seed + 1, 900))
        return text, text[:len(text) // 2] + other[:len(text) // 2]

    (text, half), other = half_edited(8), " ".join(prose(9, 900))
    rows = [(1, text, text), (2, text, half), (3, text, other), (4, "", None), (5, None, text), (6, "ab", "ab"),
            (7, text * 50, text * 50 + "x"), (8, "x" * 5000, "x" * 5000 + "y")]
    rows += [(100 + seed, *half_edited(seed)) for seed in range(1000, 1080, 2)]
    got = {r.id: r for r in fingerprints.compare_texts(
        spark.createDataFrame(rows, "id long, text string, other string"), "text", ["other"]).collect()}
    assert [got[i].near_other for i in (1, 4, 6)] == [1.0, 1.0, 1.0]
    assert got[3].near_other < 0.15 and got[7].near_other > 0.9
    assert got[1].fingerprint == got[2].fingerprint == got[5].other_fingerprint
    assert got[5].near_other == 0.0 and got[8].near_other > 0.9
    halves = [r.near_other for i, r in got.items() if i > 1000]
    assert len(halves) == 40 and 0.45 < sum(halves) / 40 < 0.55
    assert min(halves) > 0.15  # nearer than unrelated texts, even where few chunks make the measure coarse


def test_fingerprints_of_repetitive_texts_follow_edits():
    texts = [" ".join([" ".join(prose(seed, 20 + seed))] * (40 + 3 * seed)) for seed in range(24)]
    before = fingerprints.signatures([t.encode() for t in texts])
    for edited in ([" ".join(prose(99, 25)) + " " + t for t in texts], [t + " " + " ".join(prose(99, 25)) for t in texts]):
        assert min(fingerprints.likeness(before, fingerprints.signatures([t.encode() for t in edited]))) > 0.5


def _peak_mb(work) -> float:
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_memory_follows_blocks_not_batches():
    """Large batches and long texts must not multiply in a worker."""
    texts = pa.array([" ".join(prose(i, 400)) for i in range(50)] * 200)
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), texts], ["doc_id", "text"])
    assert batch.nbytes > 25e6
    model = quality.QualityModel(np.ones(quality.BUCKETS), np.ones(quality.BUCKETS), 1.0, 0.0)
    model.scores(texts[:100])  # fills tables that are kept between calls
    assert _peak_mb(lambda: model.scores(texts)) < 60
    assert _peak_mb(lambda: [None for _ in near_duplicates._sketch_batches(iter([batch]))]) < 60
    item = " ".join(prose(70, 40))
    long = " ".join([*prose(71, 150_000), item, *prose(72, 150_000)])
    index = decontaminate.BenchmarkIndex([(1, item)])
    found = []
    assert _peak_mb(lambda: found.extend(index.search(pa.array([long])))) < 150
    assert found[0][1] == {0: (1.0, 150_000)}


def test_token_records_round_trip(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [r for r in odd_docs if r[0] not in (407,)] + [(None, "no id"), (1000, "A <|endoftext|> b c İ ΑΣ é"), (3, "two")]
    written = token_records.write_records(spark.createDataFrame(rows, DOCS).repartition(3), new_folder(spark, "records"), path, 1)
    tokenizer, start = Tokenizer.from_file(path), 0
    got = sorted(token_records.read_documents(spark, written).collect(), key=lambda r: r.start)
    for row, (doc_id, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    first = written.first()
    every = list(token_records.read_payloads(first["data"], first["index"]))
    assert token_records.read_record(first["data"], first["index"], len(every) - 1) == every[-1]
    with pytest.raises(ValueError):
        token_records.parse_record(b"\x01" + bytes(30))
    empty = token_records.write_records(spark.createDataFrame([], DOCS), new_folder(spark, "records"), path, 1)
    assert token_records.read_documents(spark, empty).count() == 0


def test_main_text_of_broken_and_marked_up_pages():
    page = main_text.Page("""<body><header><h1>Site</h1></header><div class="cookie-notice">We use</div><main><article class=post>
        <header><h1>T &amp; U</h1></header><p>One <b>two</b><br>three<p>Four<ul><li>a<li>b</ul><aside>x</aside>
        <section id="comments"><p>nice</p></section><script>"</p>"</script></article></main><form>q</form><!-- open""")
    assert page.text() == "T & U\nOne two three\nFour\na\nb"
    assert main_text.Page("").text() == "" and main_text.Page("plain &lt;3 text").text() == "plain <3 text"


@pytest.mark.parametrize("html, text", [
    ('<article class="post category-social"><h2 id="social-costs">Costs</h2><section id="menu-planning">Plans</section></article>',
     "Costs\nPlans"),
    ('<div class="page sidebar-left"><main class="has-sidebar"><p>Story</p><div class="share">x</div></main></div>', "Story"),
    ('<main><p>Story</p><div id="comments"><article class="comment">nice</article></div></main>', "Story"),
    ('<div class="has-sidebar"><h2 id="social">Costs</h2><p>Story</p><div class="left-sidebar">x</div></div>', "Costs\nStory")])
def test_names_of_topics_remove_nothing(html, text):
    assert main_text.Page(html).text() == text


@pytest.mark.parametrize("html, text", [
    ("<p title=it's>Hello</p><p>It's here</p>", "Hello\nIt's here"),
    ('<div id="share-price"><p>Up</p></div><div class="share-buttons">x</div><div id="site-footer">y</div>', "Up"),
    ("<p title=\"a>b\" class='c>d' id = 'e'>Hi</p><p title=\"open>There</p>", "Hi\nThere"), ("a < b <3 c", "a < b <3 c")])
def test_odd_tags_keep_their_text(html, text):
    assert main_text.Page(html).text() == text


@pytest.mark.parametrize("markup", ["<font>", "<a b ", "</x><font>", "<b><blockquote>", "<a x='", "<!-- "])
def test_broken_markup_takes_time_in_proportion(markup):
    begin = time.process_time()
    main_text.Page(markup * 50_000)
    assert time.process_time() - begin < 5  # the square of its length would take minutes


def test_recurring_subtrees_are_site_template(spark):
    pages = [(i, f"http://Site.example/{i}?a=1", f"<body><div>Read more offers</div><div>Story {i} of the day</div></body>")
             for i in range(8)]
    copies = [(20 + i, f"http://copy.example/{i}", "<body><div>The same story</div></body>") for i in range(8)]
    frame = spark.createDataFrame([*pages, *copies, (40, None, None)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(frame).collect()}
    assert got == {**{i: f"Story {i} of the day" for i in range(8)}, **{20 + i: "The same story" for i in range(8)}, 40: ""}


def test_near_copies_and_quotes_keep_their_paragraphs(spark):
    story, quote = (" ".join(prose(seed, 80)) for seed in (30, 31))
    near = [(i, "http://near.example/", f"<p>{story}</p><p>Printed on day {i}</p>") for i in range(8)]
    quoting = [(20 + i, "http://quote.example/", f"<p>{' '.join(prose(60 + i, 90))}</p>" + f"<p>{quote}</p>" * (i < 6))
               for i in range(20)]
    pages = [(i, url + str(i), f"<body><p>All rights reserved</p>{html}</body>") for i, url, html in near + quoting]
    got = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(story in got[i] for i in range(8)) and all(quote in got[20 + i] for i in range(6))
    assert not any("All rights reserved" in got[20 + i] for i in range(20))


@pytest.mark.parametrize("module, label, least", [(toxicity, "toxic", 0.95), (quality, "quality", 0.97)])
def test_classifiers_on_held_out_documents(spark, module, label, least):
    root = os.path.join(data_dir(), "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    rows = (module.score(docs, module.fit_on(docs, labels)).where("held_out").join(labels, "doc_id")
            .select("score", "predicted", F.col(label).alias("truth")).toPandas())
    assert (rows.predicted == rows.truth).mean() > least


@pytest.mark.parametrize("module, label", [(toxicity, "toxic"), (quality, "quality")])
def test_scores_keep_the_class_shares_of_a_thinned_sample(spark, monkeypatch, module, label):
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.lit("the same words").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 10 == 0).cast("int").alias(label))
    monkeypatch.setattr(module, "TRAINING_PER_CLASS", 400)
    score = module.fit_on(docs, labels).scores(pa.array(["the same words"]))[0]
    assert score == pytest.approx(0.1, abs=0.03)


@pytest.mark.parametrize("module", [toxicity, quality])
def test_classifiers_without_usable_labels(module):
    texts = pa.array(["some words", "", None], pa.string())
    for truth in ([], [1], [0, 1]):
        rows = pa.table({"text": pa.array(["a b c"] * len(truth), pa.string()), "label": pa.array(truth, pa.int32())})
        scores = module.fit(rows).scores(texts)
        assert len(scores) == 3 and ((scores >= 0) & (scores <= 1)).all()


def test_held_out_rows_follow_the_checksum(spark):
    got = spark.range(200).select("id", labelled.is_held_out(F.col("id")).alias("out")).collect()
    assert all(r.out == (zlib.crc32(str(r.id).encode()) % 4 == 2) for r in got)


def test_mixing_meets_the_targets(spark):
    languages = {"x": ["ba", "bo", "bi"], "y": ["ka", "ko", "ki"]}
    rows = [(i, " ".join(random.Random(i).choices(languages["x" if i % 4 else "y"], k=30)), "x" if i % 4 else "y")
            for i in range(400)] + [(1000, None, None), (1001, "", "x"), (None, "ba bo", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string").withColumn("rate", F.lit("clash"))
    rates = mixing.mixing_rates(docs, docs.where("doc_id < 200"), {"x": 1, "y": 1}).cache()
    total = rates.agg(F.sum("tokens")).first()[0]
    for domain in ("x", "y"):
        share = rates.agg(F.sum(F.col("tokens") * F.col("rate") * F.col("probabilities")[domain])).first()[0] / total
        assert share == pytest.approx(0.5, abs=0.001)
    assert rates.count() == 403 and rates.where("rate < 0").count() == 0
    repeated = mixing.mixed(docs, rates)
    assert repeated.columns == docs.columns and repeated.count() == rates.agg(F.sum("copies")).first()[0]


def test_mixing_reaches_targets_of_overlapping_domains(spark):
    """Documents between domains need many steps, in which the rates of some fall to zero."""
    some = np.random.default_rng(0)
    rows = [(int(n) + 1, *map(float, p)) for n, p in zip(some.pareto(2, 2000) * 100, some.dirichlet([1] * 4, 2000))]
    wanted = [0.64, 0.12, 0.12, 0.12]
    rated = mixing._descend(spark.createDataFrame(rows, "tokens long, p_0 double, p_1 double, p_2 double, p_3 double").coalesce(1).cache(), wanted)
    sums = rated.agg(F.sum("tokens"), *[F.sum(F.col("tokens") * F.col("rate") * F.col(f"p_{k}")) for k in range(4)]).first()
    assert [s / sums[0] for s in sums[1:]] == pytest.approx(wanted, abs=2e-4)
    assert rated.where("rate = 0").count() > 0
