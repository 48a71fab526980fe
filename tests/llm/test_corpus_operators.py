"""Corpus operators against plain brute-force versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from finpanel.llm import (
    decontaminate, html_wrappers, line_spread, mixing, near_copies, pair_ranking, repeats, top_k, toxicity, warc_fixity,
)
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"
WORDS = [a + b + c for a in ("ba", "ke", "li", "mo", "nu") for b in ("r", "s", "t") for c in ("an", "el", "is", "or")]


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def table(spark, texts, ids=None, sources=None):
    """Documents with a null, an empty and a repeated row; ``score`` clashes with a result column."""
    ids = ids or list(range(len(texts)))
    sources = sources or [f"s{i % 3}" if i % 7 else None for i in range(len(texts))]
    rows = [(i, t, "xx", s, None if t is None else len(t), 0.5) for i, t, s in zip(ids, texts, sources)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    out = [prose(rng, rng.randint(30, 120)) for _ in range(40)]
    for i in range(12):  # copies with a few words changed
        words = out[i % 4].split()
        for _ in range(i // 3):
            words[rng.randrange(len(words))] = "other"
        out.append(" ".join(words))
    return out + [None, "", "  \n", "one", "ONE", out[5], "ä" * 300, prose(rng, 20_000)]


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    width = min(width, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if width else set()


@pytest.mark.parametrize("width", [2, 5])
def test_near_copies_equal_all_pairs(spark, texts, width):
    sets = [shingles(t, width) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copies(table(spark, texts), width).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_one_document_of_each_group_stays(spark):
    a, b = prose(random.Random(1), 50), prose(random.Random(2), 50)
    docs = table(spark, [a, a, a, b, None, None, b], ids=[4, 4, 9, 3, 5, None, None])
    kept = near_copies.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1, r.text or "") for r in kept.collect()) == sorted([(4, a), (3, b), (5, ""), (-1, "")])


def test_leaks_are_found_in_long_documents(spark, texts, monkeypatch):
    items = [(1, " ".join(texts[-1].split()[9000:9030])), (2, prose(random.Random(9), 25)), (3, "one"), (4, None), (5, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = table(spark, texts)
    found = decontaminate.leaks(docs, benchmark)
    want = {(len(texts) - 1, 1), (55, 3), (56, 3)}
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want
    assert {r.doc_id for r in docs.join(decontaminate.without_leaks(docs, benchmark), "doc_id", "left_anti").collect()} == {d for d, _ in want}
    monkeypatch.setattr(decontaminate, "SHARED_BYTES", 0)  # the way for large benchmarks
    assert {(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, benchmark).collect()} == want


def test_mixture_meets_targets(spark, texts):
    docs = table(spark, texts)
    placed, spans = mixing.mixture_spans(docs, [5.0, 2.0, 1.0], share=1.5, block_words=16)
    taken = {}
    for r in spans.collect():
        taken[r.doc_id] = taken.get(r.doc_id, 0) + r.to_word - r.from_word
    by_source = {}
    for r in placed.collect():
        assert r.size == len((texts[r.doc_id] or "").split()) and taken.get(r.doc_id, 0) <= 2 * r.size
        size, target, got = by_source.get(r.source, (0, 0, 0))
        by_source[r.source] = size + r.size, r.target, got + taken.get(r.doc_id, 0)
    assert sum(t for _, t, _ in by_source.values()) == pytest.approx(1.5 * sum(s for s, _, _ in by_source.values()))
    assert all(abs(got - target) <= 32 for _, target, got in by_source.values())

    first, again = (mixing.mixture(docs, [1.0], share=2.0, block_words=16).orderBy("source", "slot").collect() for _ in range(2))
    assert first == again
    assert sorted(w for r in first for w in r.text.split()) == sorted(2 * [w for t in texts for w in (t or "").split()])


def test_slots_of_many_and_of_large_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_SLOTS", 64)
    monkeypatch.setattr(mixing, "STREAM_PARTS", 8)
    rows = [(i, f"s{i}", 100, 10.0, 3, 0 if i % 10 == 3 else 1 + i % 4) for i in range(3000)] + [(3000, None, 100, 10.0, 4000, 9000)]
    plan = spark.createDataFrame(rows, "source_no int, source string, source_size long, target double, blocks long, slots long")
    slots = mixing.mixture_slots(plan)
    got = {r.source_no: r for r in slots.groupBy("source_no").agg(F.count("slot").alias("n"), F.countDistinct("slot").alias("own"), F.max("slot").alias("last")).collect()}
    assert {no: (r.n, r.own, r.last + 1) for no, r in got.items()} == {r[0]: (r[5],) * 3 for r in rows if r[5]}
    uses = slots.filter("source_no = 3000").groupBy("block").count().agg(F.count("block"), F.min("count"), F.max("count")).first()
    assert tuple(uses) == (4000, 2, 3)
    tasks = slots.filter("source_no = 3000").select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks > 1


def test_capped_targets_reshare_the_excess():
    assert mixing.capped_targets([10, 100, 100], [5, 2, 1], 210) == pytest.approx([20, 380 / 3, 190 / 3])
    assert mixing.capped_targets([0, 0], [1, 1], 0) == [0, 0]


def test_repeats_equal_every_window(spark):
    rng = random.Random(8)
    base = prose(rng, 120)
    made = [base, "x" + base[50:400] + "é" + base[300:], "ab" * 200, None, "", "short", base, "ab" * 60 + base[7:130]]
    seen, want = set(), {}
    for i, text in enumerate(made):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for p in range(len(data) - 99):
            gone[p:p + 100] |= data[p:p + 100] in seen
            seen.add(data[p:p + 100])
        want[i] = len(data), int(gone.sum()), hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest()
    got = repeats.without_repeats(table(spark, made)).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in got} == want


def test_repeats_order_texts_that_share_an_id(spark):
    text = prose(random.Random(4), 60)
    got = repeats.without_repeats(table(spark, [text, text, "new " + text, text], ids=[1, 1, 1, None])).collect()
    assert sorted(r.n_removed > 0 for r in got) in ([False, False, True, True], [False, True, True, True])
    assert all(r.n_removed == r.n_bytes for r in got if r.doc_id is None)


@pytest.mark.parametrize(("shard", "pack"), [(8192, 32_000_000), (30, 200)])
def test_top_k_equals_full_scan(spark, monkeypatch, shard, pack):
    monkeypatch.setattr(top_k, "SHARD_ROWS", shard)
    monkeypatch.setattr(top_k, "PACK_BYTES", pack)
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(0, 0.2, 8) * (rng.random(8) < 0.7)).tolist()) for i in range(200)]
    rows += [(200, None), (220, [float("nan")] * 8), (240, rows[0][1]), (260, [0.0] * 8), (280, [0.5] * 3), (281, [-0.5] * 3), (300, [])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k.top_k(vectors.select("vec_id", top_k.quantised(F.col("embedding")).alias("vector")), F.col("vec_id") % 20 == 0, 5)
    whole = {i: np.floor(64 * np.array(v)).astype(int) for i, v in rows if v is not None and not any(np.isnan(v))}
    want = []
    for q in (i for i in whole if i % 20 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == sorted(want)
    assert found.count() == len(want)
    assert sorted(map(tuple, found.select("vec_id", "rank").collect())) == sorted((i, n) for _, n, i, _ in want)


def test_main_text_leaves_out_page_furniture(spark):
    def page(i, extra=""):
        return (
            f"<html><head><title>t{i}</title><script>var a='<p>x</p>'</script></head><body><nav><ul><li>home{i}</ul></nav>"
            f"<div class='ad'>buy {i}</div><article><h1>Title {i}</h1><p>Fish &amp;\n chips <b>n</b>o {i}<br>two{extra}</article>"
            f"<section id=comments><p>first! {i}</p></section><footer>&copy; me</footer>"
        )

    pages = [(i, "http://a.example/x", page(i, "<aside>see also</aside>" if i == 1 else "")) for i in range(3)]
    pages += [(3, None, None), (4, "http://b.example/", "<div><p>plain words here</p></div>"), (5, "http://[bad", "")]
    got = {r.page_id: r.text for r in html_wrappers.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i} Fish & chips no {i} two" for i in range(3)} | {3: "", 4: "plain words here", 5: ""}


def test_every_template_of_a_host_is_read(spark):
    shapes = [
        "<nav>home</nav><article><p>{}</p></article>", "<nav>home</nav><main><p>{}</p></main>",
        "<nav>home</nav><div><p>{}</p></div>", "<nav>home</nav><section><div><p>{}</p></div></section>",
    ]
    pages = [(i, url, shapes[i % 4].format(f"text {i} " + "long " * (i % 4) + "end"))
             for i, url in enumerate(["http://a.example/x"] * 8 + [None] * 8 + ["http://[bad"] * 4)]
    got = {r.page_id: r.text for r in html_wrappers.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"text {i} " + "long " * (i % 4) + "end" for i in range(20)}


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><nav>home</nav><article><p>{}</p></article>",
    "<div id='header-fixed-wrapper'><nav>home</nav><article><p>{}</p></article></div>",
    "<form action=x><nav>home</nav><div><p>{}</p></div></form>",
    "<div class=widget><form><main class='with-sidebar'><p>{}</p></main></form></div><footer>me</footer>",
    "<article><p>{}</p></article><section id=comments><article>" + "first! " * 40 + "</article></section>",
    "<div><h1>{}</h1></div><div class=comments><p>" + "first! " * 40 + "</p></div>",
    "<div><p>{}</p></div><div class=sidebar>" + "link " * 12 + "</div>",
    "<div><p>{}</p></div><nav>" + "link " * 90 + "</nav>",
])
def test_frames_of_a_page_are_no_asides(page):
    text = "plain words of the article"
    found = html_wrappers.blocks(page.format(text))
    wanted = html_wrappers.article_tokens([[token, False, False, None, said.count(" ") + 1] for token, said in found])
    assert [said for token, said in found if token in wanted] == [text]


def test_inline_elements_stay_whatever_their_class(spark):
    page = (
        "<nav>home</nav><article><p>See the <a class='search-link'>search engine</a> page {0}.</p>"
        "<pre><span class=\"comment\"># note</span> <code class=header>x</code> = {0}</pre><p>Last <em class=ad>one</em></article>"
    )
    pages = spark.createDataFrame([(i, "http://a.example/", page.format(i)) for i in range(3)], "page_id long, url string, html string")
    assert {r.text for r in html_wrappers.main_text(pages).collect()} == {f"See the search engine page {i}. # note x = {i} Last one" for i in range(3)}


@pytest.mark.parametrize("part", ["<a ", '<a "', "<a '", "<script ", "<! ", "<div>x", "</div>", "<div><p>x</p>", "<!--", "&"])
def test_broken_and_deep_markup_is_read_once(part):
    found = html_wrappers.blocks(part * (500_000 // len(part)))
    assert sum(text.count("x") for _, text in found) == ("x" in part) * (500_000 // len(part))
    assert max((len(token) for token, _ in found), default=0) < 1000


def test_wrapper_marks_optional_and_repeated_parts():
    first = [["h1", False, False, "A", 1], ["p", False, False, None, 9], ["note", False, False, "same", 1]]
    other = [["h1", False, False, "B", 1], ["p", False, False, None, 9], ["p", False, False, None, 5], ["ad", False, False, "x", 1],
             ["note", False, False, "same", 1]]
    wrapper = html_wrappers.aligned(first, html_wrappers.folded(other))
    assert [x[:4] for x in wrapper] == [
        ["h1", False, False, None], ["p", False, True, None], ["ad", True, False, "x"], ["note", False, False, "same"]
    ]


def test_audit_finds_damaged_records(spark):
    pages = spark.createDataFrame([(i, f"u{i}", "body" * i * 50) for i in range(60)] + [(None, None, None)], "page_id long, url string, html string")
    original = warc_fixity.archive(pages)
    assert warc_fixity.audit(original, original).isEmpty()
    changed = F.when(F.col("page_id") == 17, F.encode(F.lit("broken"), "UTF-8")).otherwise(F.col("record"))
    found = warc_fixity.audit(original, original.filter("page_id is null or page_id != 40").withColumn("record", changed))
    offsets = {r.offset: r.page_id for r in original.filter("page_id is not null").collect()}
    assert {(offsets[r.offset], r.status) for r in found.collect()} == {(17, "changed"), (40, "missing")}
    assert warc_fixity.audit(original.limit(0), original.limit(0)).isEmpty()

    stored = warc_fixity.records(pages).select("file", "page_id", F.octet_length("record").alias("n_bytes"), F.sha2("record", 256).alias("digest"))
    assert warc_fixity.audit(original, warc_fixity.placed(stored)).isEmpty()


def test_pages_without_an_id_fill_many_files(spark, monkeypatch):
    monkeypatch.setattr(warc_fixity, "PAGES_PER_FILE", 20)
    pages = spark.createDataFrame([(None if i % 2 else i, f"u{i}", "body") for i in range(400)], "page_id long, url string, html string")
    original = warc_fixity.archive(pages)
    sizes = {r.file: r["count"] for r in original.filter("page_id is null").groupBy("file").count().collect()}
    assert sum(sizes.values()) == 200 and len(sizes) > 5 and max(sizes.values()) < 60 and max(sizes) < 0
    lost = original.filter("page_id is null").orderBy("file", "offset").first()
    found = warc_fixity.audit(original, original.filter((F.col("file") != lost.file) | (F.col("offset") != lost.offset)))
    assert [tuple(r) for r in found.collect()] == [(lost.file, lost.offset, "missing")]


def test_lines_on_many_sites_go(spark):
    rows = [(i, f"own {i}\nShared line \n{'few sites' if i < 4 else 'own too ' + str(i)}", "xx", f"site{i}", 3, 0.1) for i in range(12)]
    rows += [(20, None, "xx", None, None, None), (21, "", "xx", "site1", 0, None), (22, "\n\nshared line\n", "xx", None, 1, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_spread.without_boilerplate(docs).collect()}
    assert got[0] == ("own 0\nfew sites", 1) and got[9] == ("own 9\nown too 9", 1)
    assert got[20] == (None, 0) and got[21] == ("", 0) and got[22] == ("\n\n", 1)
    assert line_spread.cleaned(docs).columns == docs.columns
    assert {r.lines_removed for r in line_spread.cleaned(docs.withColumn("lines_removed", F.lit("mine"))).collect()} == {"mine"}
    exact = docs.select("source", F.explode(F.split("text", "\n")).alias("line")).groupBy(F.lower(F.trim("line")).alias("line")).agg(
        F.countDistinct(F.coalesce("source", F.lit("none"))).alias("sites")).filter("line != '' and sites >= 10")
    assert exact.count() == line_spread.boilerplate_lines(docs).count() == 1


def test_text_copied_to_many_sites_stays(spark):
    """A text on 12 sites, some copies with a line of their own, keeps its lines but loses a menu line."""
    rng = random.Random(5)
    copied = [prose(rng, 12) for _ in range(6)]
    texts = ["\n".join(["Menu", *copied, *["edited"] * (i % 2)]) for i in range(12)]
    texts += [f"Menu\n{prose(rng, 30)}" for _ in range(12)]
    docs = table(spark, texts, sources=[f"site{i % 12}" for i in range(24)])
    got = {r.doc_id: (r.text, r.lines_removed) for r in line_spread.without_boilerplate(docs).collect()}
    assert got == {i: (t.removeprefix("Menu\n"), 1) for i, t in enumerate(texts)}
    assert near_copies.one_per_group(line_spread.cleaned(docs)).count() == 13


def labelled(spark, column):
    """Made-up texts: junk or insults carry the label that the scores must learn."""
    rng = random.Random(6)
    rows = []
    for i in range(600):
        words, bad = prose(rng, rng.randint(20, 80)).split(), i % 4 == 0
        if bad and column == "quality":
            words = [w + "###" for w in words]
        elif bad:
            for _ in range(4):
                words.insert(rng.randrange(len(words)), rng.choice(["zworg", "zworgen", "blarf"]))
        rows.append((i, " ".join(words), int(bad == (column == "toxic"))))
    rows += [(600, None, None), (601, "", None)]
    both = spark.createDataFrame(rows, f"doc_id long, text string, {column} int")
    return both.select("doc_id", "text"), both.select("doc_id", column), {r[0]: r[2] for r in rows}


def test_quality_ranks_held_out_documents(spark):
    docs, labels, truth = labelled(spark, "quality")
    model = pair_ranking.fit(docs, labels.filter("doc_id % 5 != 0"))
    scores = {r.doc_id: r.score for r in docs.select("doc_id", model.score(F.col("text")).alias("score")).collect()}
    held = [i for i in scores if i % 5 == 0 and truth[i] is not None]
    assert np.mean([(scores[i] >= pair_ranking.ACCEPT_FROM) == bool(truth[i]) for i in held]) > 0.97
    assert all(0 <= s <= 1 for s in scores.values())
    unlabelled = pair_ranking.fit(docs, labels.limit(0))
    assert pair_ranking.accepted(docs, unlabelled).count() == docs.count()


def test_toxicity_scores_held_out_documents(spark):
    docs, labels, truth = labelled(spark, "toxic")
    model = toxicity.fit(docs, labels.filter("doc_id % 3 != 1"))
    scores = {r.doc_id: r.score for r in model.score(docs).collect()}
    held = [i for i in scores if i % 3 == 1 and truth[i] is not None]
    assert np.mean([(scores[i] >= toxicity.TOXIC_FROM) == bool(truth[i]) for i in held]) > 0.97
    assert all(0 <= s <= 1 for s in scores.values())
    assert {r.score for r in toxicity.fit(docs, labels.limit(0)).score(docs).collect()} == {0.0}


def test_empty_tables(spark):
    docs = table(spark, ["a"]).limit(0)
    assert near_copies.near_copies(docs).isEmpty() and near_copies.one_per_group(docs).isEmpty()
    assert repeats.without_repeats(docs).isEmpty() and line_spread.without_boilerplate(docs).isEmpty()
    assert mixing.mixture(docs, [1.0]).isEmpty() and mixing.mixture_spans(docs, [1.0])[1].isEmpty()
    assert decontaminate.leaks(docs, spark.createDataFrame([], "item_id long, text string")).isEmpty()
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert top_k.top_k(vectors, F.lit(True)).isEmpty()
    assert html_wrappers.main_text(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()
