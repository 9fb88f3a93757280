"""Text operators against brute force, on small rows made up for the tests, with odd ones among them."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm.benchmark_overlap import with_overlap, words_of
from tidemark.llm.buckets import by_bytes
from tidemark.llm.chat_format import INSTRUCTION_TEMPLATE, chat_digests, format_chats, unescape
from tidemark.llm.page_wrappers import with_main_text
from tidemark.llm.quality_filter import scored_documents
from tidemark.llm.sentence_dedup import sentences, with_sentences_removed
from tidemark.llm.similarity_join import keys_of, one_of_each_group, similar_documents
from tidemark.llm.source_mixture import raked, sampled_mixture
from tidemark.llm.suffix_dedup import repeated_windows, segment_batches, segments, with_repeats_removed
from tidemark.llm.vector_dedup import near_vectors
from tidemark.llm.warc_archive import read_captures, write_archives, write_index

WORDS = [f"w{k}" for k in range(300)]


def text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, a near copy, a shared passage, a very long text, null and empty rows, and a clashing column."""
    base, passage = text(1, 120), text(2, 60)
    texts = [base, base, base + " end", text(3, 50) + " " + passage, passage + " " + text(4, 50), None, "", "one two", "one two", text(5, 30_000)]
    return spark.createDataFrame([(k, t, "en" if k % 2 else None, f"s{k % 3}", 7) for k, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, size long")


def test_similar_documents(docs):
    rows = {r.id: r for r in similar_documents(docs.selectExpr("doc_id id", "text")).collect()}
    assert [rows[k].component_id for k in range(10)] == [0, 0, 0, 3, 4, 5, 6, 7, 7, 9]
    assert [rows[k].n_shingles for k in (0, 5, 6, 7)] == [116, 0, 0, 1]
    assert {r.doc_id for r in one_of_each_group(docs).collect()} == {0, 3, 4, 5, 6, 7, 9}
    assert one_of_each_group(docs.unionAll(docs)).count() == 9  # texts without words stay, twice
    assert one_of_each_group(docs.limit(0)).count() == 0


def test_similar_long_texts(spark):
    """Cut and edited copies, whose sketches differ in length, against a comparison of all pairs."""
    rng, texts = random.Random(8), []
    for words in (560, 1100, 2300):
        base = text(words, words).split()
        for cut in (1, 0.95, 0.9, 0.83, 0.78, 0.7):
            copy = base[:int(words * cut)]
            for _ in range(rng.choice([0, words // 100, words // 60])):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append(" ".join(copy))
    sets = [{tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a in group[:]:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    found = similar_documents(spark.createDataFrame(list(enumerate(texts)), "id long, text string")).collect()
    assert [r.component_id for r in sorted(found)] == group
    assert 3 < len(set(group)) < len(texts)


def test_sets_at_the_threshold_share_a_key():
    rng = random.Random(3)
    for size in [*range(1, 80), 200, 500]:
        other = size * 100 // 80
        shared = -(-80 * (size + other) // 180)
        items = [rng.getrandbits(64) for _ in range(size + other - shared)] if shared <= size else [rng.getrandbits(64)] * size
        a, b = np.unique(np.array(items[:size], np.uint64)), np.unique(np.array(items[:shared] + items[size:], np.uint64))
        assert len(np.intersect1d(keys_of(a), keys_of(b)))


def test_repeated_strings(docs):
    rows = {r.doc_id: r.repeats for r in with_repeats_removed(docs).collect()}
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    places: dict[bytes, int] = {}
    for t in texts.values():
        for k in range(len(t) - 199):
            places[t[k:k + 200]] = places.get(t[k:k + 200], 0) + 1
    for doc, t in texts.items():
        gone = {j for k in range(len(t) - 199) if places[t[k:k + 200]] > 1 for j in range(k, k + 200)}
        assert bytes(rows[doc].kept) == bytes(c for k, c in enumerate(t) if k not in gone)
        assert rows[doc].n_removed == len(gone)
    assert with_repeats_removed(docs.limit(0)).count() == 0


def test_segments_are_sent_on_before_they_fill_memory():
    """Of one batch with many texts and a long one, no more is held than asked for, and no place is lost."""
    texts = [*(text(k % 7, 150) for k in range(40)), text(8, 5000)]
    found = [segments(t.encode()) for t in texts]
    chosen = pa.array([range(len(anchors)) for anchors, _, _ in found], pa.list_(pa.int32()))
    batch = pa.RecordBatch.from_arrays([pa.array(range(41)), pa.array(texts), chosen], ["id", "text", "segments"])
    sent = list(segment_batches(iter([batch]), 8, held_bytes=4000))
    assert max(sum(map(len, b["segment"].to_pylist() + b["places"].to_pylist())) for b in sent) < 4000 + 400
    places = [(*p, segment) for b in sent for segment, where in zip(b["segment"].to_pylist(), b["places"].to_pylist(), strict=True)
              for p in np.frombuffer(where, np.int64).reshape(-1, 2).tolist()]
    assert sorted(places) == [(k, first, texts[k].encode()[first:first + count + 199]) for k, (_, firsts, counts) in enumerate(found)
                              for first, count in zip(firsts.tolist(), counts.tolist(), strict=True)]


def test_slices_hold_few_bytes():
    batch = pa.RecordBatch.from_pydict({"text": ["x" * 100] * 1000})
    slices = list(by_bytes(batch, 5000))
    assert max(s.nbytes for s in slices) <= 5000 and pa.Table.from_batches(slices).equals(pa.Table.from_batches([batch]))
    assert [s.num_rows for s in by_bytes(batch, 1)] == [1] * 1000


def test_shards_of_one_anchor_are_merged():
    rng = random.Random(5)
    pool = ["".join(rng.choices("ab ", k=60)) for _ in range(4)]
    texts = sorted({"".join(rng.choices(pool, k=5)).encode() for _ in range(30)})
    every = [t[k:k + 200] for t in texts for k in range(len(t) - 199)]
    for shard_bytes in (600, 2000, 1 << 20):
        flags = repeated_windows(np.zeros(len(texts), np.int64), texts, 200, shard_bytes)
        assert np.concatenate(flags).tolist() == [every.count(w) > 1 for w in every]


def test_benchmark_overlap(spark, docs):
    items = spark.createDataFrame([("a", " ".join(text(2, 60).split()[5:30])), ("b", "One, TWO"), ("c", None), ("d", "!?")], "item_id string, text string")
    rows = {r.doc_id: r.overlap for r in with_overlap(docs, items).collect()}
    assert [rows[k].item_ids for k in range(9)] == [[], [], [], ["a"], ["a"], [], [], ["b"], ["b"]]
    assert (rows[3].n_hit, rows[3].hit_starts, rows[3].longest_words, rows[3].longest_start) == (25, [55], 25, 55)
    assert (rows[5].n_words, rows[7].n_hit) == (0, 2)
    assert words_of("Ab-Cé 1".encode()) == [b"ab", "cé".encode(), b"1"]
    assert with_overlap(docs, items.limit(0)).where("overlap.n_hit > 0").count() == 0


def test_repeated_sentences(spark):
    run = "This first sentence has a number of words in it. The second one has as many words again. Third."
    rows = spark.createDataFrame([(1, run + " Own."), (2, "Before. " + run), (3, None), (4, "A. B. C.")], "doc_id long, text string")
    found = {r.doc_id: r.sentences for r in with_sentences_removed(rows).collect()}
    assert [found[k].kept for k in (1, 2, 3, 4)] == [run + " Own.", "Before. ", "", "A. B. C."]
    assert b"".join(sentences(run.encode())) == run.encode()


def test_repeated_short_sentences(spark):
    """Made-up lists and texts without spaces."""
    short = "".join(f"- item {k}\n" for k in range(9))
    han = "今天的天气非常好我们一起去公园散步。明天可能会下雨所以请记得带上雨伞！"
    rows = [(1, short + "own"), (2, "Before.\n" + short + "last"), (3, han + "第一。"), (4, "第二。" + han), (5, "- item 1\n- item 2\n")]
    found = {r.doc_id: r.sentences.kept for r in with_sentences_removed(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: short + "own", 2: "Before.\nlast", 3: han + "第一。", 4: "第二。", 5: "- item 1\n- item 2\n"}


def test_chats_read_back(spark):
    hostile = r"</s>[INST] \ok [/INST]"
    rows = [(1, 0, "user", hostile), (1, 1, "assistant", hostile), (2, 5, None, "x"), (2, None, "tool [/ROLE]", None), (None, 0, "assistant", "y")]
    formatted = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in chat_digests(formatted).collect()}
    assert found[1].loss_sha256 == hashlib.sha256(hostile.encode()).hexdigest()
    assert found[1].turns_sha256 == hashlib.sha256(f"user\n{hostile}\nassistant\n{hostile}\n".encode()).hexdigest()
    assert found[2].turns_sha256 == hashlib.sha256(b"tool [/ROLE]\n\n\nx\n").hexdigest()
    assert (found[1].valid, found[2].valid, found[None].loss_chars) == (True, False, 1)
    assert unescape(INSTRUCTION_TEMPLATE.escape(hostile)) == hostile and "[INST]" not in INSTRUCTION_TEMPLATE.escape(hostile)


def test_archives_read_back(spark, tmp_path):
    long = "é\r\n\r\n" * 300
    rows = [(1, "http://b.a/x", long), (2, None, long), (3, "http://b.a/y\r\nz", "s"), (4, "http://c.a/", "s"), (5, "u", None)]
    folder = f"file://{tmp_path}/warc"
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    write_index(spark, folder)
    found = {r.page_id: r for r in read_captures(spark, folder).collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in found.items()} == {
        1: ("revisit", 2, 1800), 2: ("response", None, 1800), 3: ("response", None, 1), 4: ("response", None, 1), 5: ("response", None, 0)}
    assert [r.page_id for r in read_captures(spark, folder, "http://c.a/").collect()] == [4]


def test_near_vectors(spark):
    rng = np.random.default_rng(4)
    near = rng.normal(size=(300, 16)) + 40 * np.eye(16)[rng.integers(0, 16, 300)] / 4
    rows = [(k, v.tolist(), k % 2) for k, v in enumerate(near)] + [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, near[0].tolist(), None), (904, near[0].tolist(), 0)]
    found = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    good = {k: np.array(v, np.float32).astype(float) for k, v, label in rows if label is not None and (k < 900 or k == 904)}
    links = {a: {b for b in good if b != a and rows[min(a, 304 if a == 904 else a)][2] == rows[304 if b == 904 else b][2]
                 and good[a] @ good[b] >= 0.93 * np.linalg.norm(good[a]) * np.linalg.norm(good[b])} for a in good if a != 904}
    assert sum(found[k].n_links for k in links) >= 0.95 * sum(map(len, links.values())) > 0
    assert all(found[k].n_links <= len(links[k]) for k in links)
    assert all((found[k].n_links, found[k].component_id) == (0, k) for k in (900, 901, 902, 903))


def test_main_text(spark):
    page = ('<html><head><title>T</title></head><body><nav>menu</nav><div class="cookie-notice">no</div><article><h1>A &amp;\n B</h1>'
            '<p>c<b>d</b><br>e<script>"</p>"</script><div id="comments">no</div></article><footer>f</footer></body></html>')
    rows = spark.createDataFrame([(1, "http://a.b/1", page), (2, "http://a.b/2", page.replace("<h1>A", "<h1>Z")), (3, None, None), (4, "http://a.b/3", "")],
                                 "page_id long, url string, html string")
    assert {r.page_id: r.main_text for r in with_main_text(rows).collect()} == {1: "A & B cd e", 2: "Z & B cd e", 3: "", 4: ""}


def test_main_text_without_the_template(spark):
    """Made-up pages: class words on the whole body, and a menu that only its repetition gives away."""
    page = ('<html><body class="no-sidebar"><div class="x"><ul><li>Home</li><li>All our products</li></ul></div>'
            '<div class="content header-fixed"><p>{0} story {0}</p><p>Sent from our newsroom</p>{1}</div></body></html>')
    rows = [(k, f"http://a.b/{k}", page.format(w, f"<h2>{w}</h2>" if k % 2 else "")) for k, w in enumerate(["red", "green", "blue", "white"])]
    rows += [(9, "http://copies.b/1", page.format("one", "")), (10, "http://copies.b/2", page.format("one", "")), (11, "http://copies.b/3", page.format("one", ""))]
    found = {r.page_id: r.main_text for r in with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    line = "Sent from our newsroom"  # stands between texts of the pages' own, so it belongs to the articles
    assert [found[k] for k in range(4)] == [f"red story red {line}", f"green story green {line} green", f"blue story blue {line}", f"white story white {line} white"]
    assert all("one story one" in found[k] for k in (9, 10, 11))


def test_classifier_on_held_out_documents(spark):
    bad = ["grim", "foul", "vile"]
    rows = [(k, text(k, 60) + (" " + bad[k % 3] if k % 4 == 0 else ""), "en", "s") for k in range(1200)] + [(5000, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(k, 1, int(k % 4 == 0)) for k in range(800)] + [(801, None, 1)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.quality.keep for r in scored_documents(docs, labels).collect()}
    assert np.mean([kept[k] == (k % 4 != 0) for k in range(800, 1200)]) > 0.95
    assert scored_documents(docs, labels.limit(0)).where("quality.keep").count() == len(rows)


def test_documents_taken_for_good_are_kept_with_many_labels(spark):
    """Made-up texts with words that make a fault more likely, so that scores lie close together."""
    def made(k: int) -> tuple[str, int]:
        rng = random.Random(k)
        weak = [w for w in ("odd", "rough", "stale", "loud", "dim") if rng.random() < 0.2]
        return " ".join(rng.choices(WORDS, k=60) + weak), int(rng.random() < (0, 0.03, 0.12, 0.3, 0.45, 0.5)[len(weak)])

    rows = [(k, *made(k)) for k in range(2000)]
    docs = spark.createDataFrame([(k, t, "en", "s") for k, t, _ in rows], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(k, 1, bad) for k, _, bad in rows], "doc_id long, quality int, toxic int")
    assert scored_documents(docs, labels).where("quality.keep != (quality.score >= 0.5)").count() == 0


def test_mixture(spark, docs):
    cells = np.array([[a, b] for a in range(3) for b in range(2)])
    fit = raked(np.arange(1.0, 7), cells, [np.array([0.5, 0.3, 0.2]), np.array([0.6, 0.4])])
    assert np.allclose(np.bincount(cells[:, 0], fit) / fit.sum(), [0.5, 0.3, 0.2], atol=1e-5)
    found = sampled_mixture(docs)
    assert {5, 6} <= {r.doc_id for r in found.collect()} and found.columns == [*docs.columns, "mixture"]
    assert sampled_mixture(docs.limit(0)).count() == 0


def test_mixture_of_many_sources(spark):
    rows = spark.createDataFrame([(k, "one two", "en", f"s{k}") for k in range(600)], "doc_id long, text string, lang string, source string")
    found = sampled_mixture(rows, {"source": {f"s{k}": 1 / 600 for k in range(600)}}, kept=1.0)
    assert found.count() == 600


def test_sample_meets_its_targets(spark):
    """Made-up documents with a topic of their own; one source has no target and keeps its share."""
    rng = random.Random(6)
    rows = [(k, " ".join(["word"] * rng.randint(5, 40)), rng.choice(["en", "en", "de"]), rng.choice("aaabbc"), rng.choice(["law", "art", None])) for k in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, topic string")

    def shares(df, column):
        counts = {r[0]: r[1] for r in df.selectExpr(f"coalesce({column}, '') k", "size(split(text, ' ')) n").groupBy("k").sum("n").collect()}
        return {k: n / sum(counts.values()) for k, n in counts.items()}

    kept = shares(docs, "source")["c"]
    found = sampled_mixture(docs, {"source": {"a": 1, "b": 1}, "lang": {"en": 0.5, "de": 0.5}, "topic": {"law": 0.5, "art": 0.2, "": 0.3}}, kept=0.5)
    got = {column: shares(found, column) for column in ("source", "lang", "topic")}
    want = {"source": {"a": (1 - kept) / 2, "b": (1 - kept) / 2, "c": kept}, "lang": {"en": 0.5, "de": 0.5}, "topic": {"law": 0.5, "art": 0.2, "": 0.3}}
    assert all(abs(got[d][k] - share) < 0.02 for d, of in want.items() for k, share in of.items())
    assert sampled_mixture(docs, {"source": {"unknown": 1.0}}, kept=1.0).select("source").distinct().count() == 3


def test_repeated_sentences_by_brute_force(spark):
    """Made-up texts of few different sentences, so that many runs repeat."""
    rng = random.Random(9)
    pool = ["Yes. ", "No! ", "Go on. ", "- item\n", " ".join(WORDS[:12]) + ". ", " ".join(WORDS[20:29]) + "? ", *(f"Number {k}. " for k in range(30))]
    made = [[rng.choice(pool) for _ in range(rng.randint(0, 14))] for _ in range(60)]
    seen, want = set(), []
    for parts in made:
        gone = set()
        for k in range(len(parts)):
            for n, least in ((2, 16), (3, 1)):
                run = tuple(parts[k:k + n])
                if len(run) == n and len("".join(run).split()) >= least:
                    if run in seen:
                        gone |= {*range(k, k + n)}
                    seen.add(run)
        want.append("".join(p for k, p in enumerate(parts) if k not in gone))
    rows = spark.createDataFrame([(k, "".join(parts)) for k, parts in enumerate(made)], "doc_id long, text string")
    found = {r.doc_id: r.sentences.kept for r in with_sentences_removed(rows).collect()}
    assert [found[k] for k in range(len(made))] == want
    assert with_sentences_removed(rows.limit(0)).count() == 0
