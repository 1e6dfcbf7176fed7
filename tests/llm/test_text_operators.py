"""Text operators against brute force, exact round trips and planted cases.  All texts are made up."""

import hashlib
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from visalens.llm import decontamination, groups, html_extraction, language_id, near_dedup, neighbours, quality
from visalens.llm import sentencepiece_lattice, shared_passages, substring_dedup, suffix_dedup, token_output
from visalens.llm.groups import components
from visalens.llm.shared_passages import Windows, covered, shared_spans
from visalens.llm.storage import table

SCHEMA = "doc_id long, text string, lang string, cluster string, anchor string"


def prose(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeé", k=draw.randint(1, 6))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Copies, near copies, a shared passage, periodic text, odd white space, and rows without text."""
    base = prose(1, 120)
    near = [base[:k] + ["x"] + base[k + 1 :] for k in (3, 60, 61, 90)]
    shared = prose(2, 60)
    out = [None, "", " \t\n", "one", "One two three four", "one two three four", " ".join(base), " ".join(base).upper()]
    out += [" ".join(w) for w in near] + ["\n".join(prose(10 + k, 30) + shared + prose(20 + k, 30)) for k in range(4)]
    return out + ["Der " * 300, " ".join(prose(30, 5000)), "a b\x0bc\x1fd ▁ 日本"] * 2


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Also carries columns whose names the operators use for themselves."""
    return spark.createDataFrame([(3 * i + 1, t, "xx", "c", "a") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_near_duplicates_equal_all_pairs(docs, texts):
    words = [(t or "").encode().lower().split() for t in texts]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: r for r in near_dedup.near_duplicates(docs, 85).collect()}
    for i, s in enumerate(sets):
        assert (got[3 * i + 1].n_shingles, got[3 * i + 1].component_id) == (len(s), 3 * group[i] + 1)
    kept = near_dedup.drop_near_duplicates(docs, 85)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_large_groups_lose_no_link(docs, texts, monkeypatch):
    """Tiles of three members; a chain whose ends are far from its head."""
    found = lambda: sorted((r.doc_id, r.component_id) for r in near_dedup.near_duplicates(rows, 85).collect())
    chain, words = [], prose(77, 150)
    for k in range(12):
        words = words[: 9 * k] + ["x" + str(k)] + words[9 * k + 1 :]
        chain.append((1000 - 7 * k, " ".join(words)))
    rows = docs.select("doc_id", "text").unionByName(docs.sparkSession.createDataFrame(chain, "doc_id long, text string"))
    expected = found()
    monkeypatch.setattr(near_dedup, "TILE", 3)
    assert found() == expected
    assert {c for d, c in expected if d in dict(chain)} == {1000 - 77}


def test_signature_keys_find_every_pair_within_the_distance():
    draw = np.random.default_rng(0)
    one = draw.integers(0, 1 << 20, (300, 24)).astype(np.uint64)
    other = one.copy()
    for row in other:
        row[draw.choice(24, 11, replace=False)] += np.uint64(1)
    assert (near_dedup.chunk_keys(one) == near_dedup.chunk_keys(other)).any(axis=1).all()


def test_components_of_long_paths(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 102), (101, 102), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100, 102: 100}
    assert components(edges.limit(0)).count() == 0


def test_components_of_few_edges_take_few_jobs(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(500)], "a long, b long")
    spark.sparkContext.setJobGroup("few edges", "")
    try:
        assert {r.component for r in components(edges).collect()} == {0}
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("few edges")) <= 12
        # Tasks that see a part of the edges each leave the rest to the shared rounds.
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        assert {r.component for r in components(edges).collect()} == {0}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_shared_rounds_connect_what_one_task_may_not(spark, monkeypatch):
    monkeypatch.setattr(groups, "EDGES_AT_ONCE", 1)
    edges = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 102), (101, 102)], "a long, b long").repartition(5)
    got = {r.node: r.component for r in components(edges).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100, 102: 100}


def test_what_meets_a_cluster_under_many_keys_is_compared_once(spark):
    cluster, keys = range(100), range(1000, 1040)
    known = spark.createDataFrame([(n, 0) for n in cluster], "node long, component long")
    members = [(key, n) for key in keys for n in (*cluster, 500, 501)] + [(7000, 600), (7000, 601), (7001, 1), (7001, 2)]
    found = near_dedup.around_components(spark.createDataFrame(members, "group long, node long"), known).collect()
    assert sorted(found) == [(0, n) for n in (*cluster, 500, 501)] + [(7000, 600), (7000, 601)]


def test_repeated_passages_equal_brute_force(docs, texts):
    got, seen = {r.doc_id: r for r in substring_dedup.passage_report(docs, 13).collect()}, set()
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = [tuple(words[k : k + 13]) for k in range(len(words) - 12)]
        gone = {k + j for k, w in enumerate(windows) if w in seen for j in range(13)}
        seen |= set(windows)
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone)
        row = got[3 * i + 1]
        assert (row.n_words, row.n_removed, row.kept_sha256) == (len(words), len(gone), hashlib.sha256(kept).hexdigest())


def test_removed_passage_leaves_the_rest_as_it_was(docs, texts):
    cut = substring_dedup.remove_repeated_passages(docs, 50)
    got = {r.doc_id: r.text for r in cut.collect()}
    assert cut.columns == docs.columns
    shared = " ".join(prose(2, 60)).split()
    assert shared[30] in got[3 * 12 + 1].split() and got[3 * 12 + 1] == texts[12]
    assert got[3 * 13 + 1] == "\n".join(prose(11, 30)) + "\n" + "\n".join(prose(21, 30))
    assert got[1] is None and got[4] == ""


def test_repeated_strings_equal_brute_force(docs, texts):
    raws = [(t or "").encode() for t in texts]
    count: dict[bytes, int] = {}
    for raw in raws:
        for k in range(len(raw) - 199):
            count[raw[k : k + 200]] = count.get(raw[k : k + 200], 0) + 1
    got = {r.doc_id: r for r in suffix_dedup.string_report(docs, 200).collect()}
    for i, raw in enumerate(raws):
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 199):
            if count[raw[k : k + 200]] > 1:
                gone[k : k + 200] = True
        kept = np.frombuffer(raw, np.uint8)[~gone].tobytes()
        row = got[3 * i + 1]
        assert (row.n_bytes, row.n_removed, row.kept_sha256) == (len(raw), int(gone.sum()), hashlib.sha256(kept).hexdigest())
        assert row.n_spans == "".join("x" if g else " " for g in gone).count(" x") + bool(gone[:1].any())


def test_first_copy_of_a_string_stays(docs, texts):
    cut = suffix_dedup.remove_later_copies(docs, 200)
    assert cut.columns == docs.columns
    got, seen = {r.doc_id: r.text for r in cut.collect()}, set()
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for k in range(len(raw) - 199):
            if raw[k : k + 200] in seen:
                gone[k : k + 200] = True
            seen.add(raw[k : k + 200])
        at = np.cumsum([0] + [len(c.encode()) for c in text or ""])
        kept = "".join(c for c, a, b in zip(text or "", at, at[1:]) if not gone[a:b].all())
        assert got[3 * i + 1] == (kept if text is not None else None)


def test_previous_factors_equal_brute_force():
    draw = np.random.default_rng(3)
    for letters, length in ((1, 8), (2, 9), (2, 16), (3, 20)):
        data = draw.integers(0, letters, 150).astype(np.uint8)
        starts = np.flatnonzero(draw.random(150 - length + 1) < 0.8)
        lengths, sources = suffix_dedup.previous_factors(data, starts, length)
        common = lambda a, b: next((k for k in range(length) if data[a + k] != data[b + k]), length)
        for i, a in enumerate(starts):
            assert lengths[i] == max((common(a, b) for b in starts[:i]), default=0)
            assert sources[i] < i and (not lengths[i] or common(a, starts[sources[i]]) == lengths[i])


def test_benchmark_passages(spark):
    item, short = prose(40, 25), ["kurz", "und", "gut"]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(short)), (3, None), (12, " ".join(item[5:]))], "item_id long, text string")
    rows = [
        (1, " ".join(prose(41, 20) + item[3:15] + prose(42, 20))),
        (2, "Es war KURZ, und: gut!"),
        (3, " ".join(item[:9])),
        (4, None),
        (5, " ".join(item)),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in decontamination.contamination_report(docs, items).collect()}
    assert got == {1: (52, 12, ["1", "12"]), 2: (5, 3, ["2"]), 3: (9, 0, []), 4: (0, 0, []), 5: (25, 25, ["1", "12"])}
    clean = {r.doc_id: r.text for r in decontamination.remove_benchmark_passages(docs, items).collect()}
    assert clean == {1: " ".join(prose(41, 20) + prose(42, 20)), 3: rows[2][1], 4: None}
    assert decontamination.contamination_report(docs, items.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_piece_ids_give_back_the_text_and_the_best_path(spark, docs, texts):
    encoded = sentencepiece_lattice.encode(docs)
    for r in sentencepiece_lattice.decode(encoded).collect():
        assert r.text == (texts[(r.doc_id - 1) // 3] or "").replace("▁", " ")
    pieces = spark.createDataFrame([("a", 1, -5.0), ("b", 2, -5.0), ("ab", 3, -3.0), ("ba", 4, -1.0), ("aba", 5, -7.0)], "piece string, id int, score double")
    words = spark.createDataFrame([("aba",), ("ab",), ("é",)], "word string")
    got = {r.word: r.ids for r in sentencepiece_lattice.encode_words(words, pieces, list(range(1000, 1256))).collect()}
    assert got == {"aba": [1, 4], "ab": [3], "é": [1000 + 0xC3, 1000 + 0xA9]}


def test_rare_words_get_the_same_ids_as_frequent_ones(docs):
    ids = lambda share: {r.doc_id: r.ids for r in sentencepiece_lattice.encode(docs, frequent_share=share).collect()}
    assert ids(1_000_000) == ids(50) == ids(0)


def test_no_word_goes_beyond_a_space(texts):
    for text in [*texts, " a  b▁c\n d ", "x" * 100 + " é!", "▁"]:
        words = [sentencepiece_lattice.words_of(s) or ["▁"] for s in sentencepiece_lattice.stretches_of(text)]
        assert [w for some in words for w in some] == sentencepiece_lattice.words_of(text)


def test_few_pieces_share_a_place_in_the_index():
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 5000)]
    index = sentencepiece_lattice.PieceIndex(letters, range(5000), [0.0] * 5000, list(range(256)))
    assert np.bincount(np.sort(index.hashes) >> np.uint64(44)).max() < 5
    assert {w: np.frombuffer(i, np.int32).tolist() for w, i in index.best_paths(letters).items()} == {w: [k] for k, w in enumerate(letters)}


def test_texts_are_encoded_where_they_are_read(docs):
    plan = sentencepiece_lattice.encode(docs)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "MapInPandas" in plan


def test_a_word_has_the_same_path_in_a_task_and_in_the_joins(spark):
    draw = random.Random(5)
    pieces = {p: (i, -float(draw.randrange(1, 6))) for i, p in enumerate(["a", "b", "é", "ab", "ba", "aab", "bé", "abab", "éa"])}
    words = sorted({"".join(draw.choices("abéx", k=draw.randrange(1, 9))) for _ in range(200)})
    table = spark.createDataFrame([(p, *known) for p, known in pieces.items()], "piece string, id int, score double")
    bytes_of = list(range(1000, 1256))
    joined = sentencepiece_lattice.encode_words(spark.createDataFrame([(w,) for w in words], "word string"), table, bytes_of)
    index = sentencepiece_lattice.PieceIndex(list(pieces), *zip(*pieces.values()), bytes_of)
    assert {r.word: r.ids for r in joined.collect()} == {w: np.frombuffer(i, np.int32).tolist() for w, i in index.best_paths(words).items()}


def test_quality_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit_on_sample(docs, labels, ~held, most=1500)
    rows = quality.scored(docs.filter(held), model).join(labels.select("doc_id", "quality"), "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.95
    assert np.mean([g >= 0.3 for g in good]) > 0.98
    assert ((0 <= model.score([None, "", "x" * 2_000_000])) & (model.score([None, "", "x"]) <= 1)).all()


def test_language_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language_id.fit_on_sample(docs, ~held, language_id.vocabulary(), most=150)
    got = language_id.predicted(docs.filter(held), model)
    assert got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, "12 ½ !"), (3, "ab" * 500)], "doc_id int, text string")
    assert [r.lang_pred == "und" for r in language_id.predicted(odd, model).orderBy("doc_id").collect()] == [True, True, False]


def test_all_segmentations_are_summed():
    model = language_id.PieceModel(["a", "aa"], ["x"])
    model.chance = np.array([[0.5], [0.2], [0.1]])
    assert np.exp(model.log_chances(["aaa", "ab"])).ravel() == pytest.approx([0.5**3 + 2 * 0.5 * 0.2, 0.5 * 0.1])


def test_nearest_neighbours_recall(spark):
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((1500, 16)) * draw.uniform(0.5, 1.5, (1500, 1))
    vectors[40:80] = vectors[40]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0, None] * 8), (5004, [1.0])]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got: dict[int, list] = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = []
    for q in range(0, 1500, 20):
        score = vectors @ vectors[q]
        want = [int(i) for i in np.lexsort((np.arange(1500), -score)) if i != q][:10]
        hits.append(len(set(want) & set(got[q])) / 10)
    assert set(got) == set(range(0, 1500, 20)) and np.mean(hits) > 0.9


def test_places_of_pivots_are_kept_small():
    draw = np.random.default_rng(2)
    for count, size in ((1, 1), (128, 1), (129, 2), (500, 2)):
        orders = [draw.permutation(count).astype(np.int16) for _ in range(5)]
        found = neighbours.places(pd.Series(orders))
        assert found.itemsize == size and (found == np.argsort(orders, axis=1)).all()


def test_packed_ids_come_back():
    draw = np.random.default_rng(1)
    cases = [np.array(c, np.uint64) for c in ([], [0], [2**64 - 1, 0, 2**60, 2**60 - 1, 5, 2**63])]
    for ids in cases + [draw.integers(0, 2 ** int(b), 500).astype(np.uint64) for b in range(1, 40, 3)] + [np.zeros(1000, np.uint64)]:
        assert (token_output.unpack(token_output.pack(ids)) == ids).all()


def test_token_table_equals_the_tokenizer(spark, docs, texts, tmp_path):
    import os

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_output.write_token_ids(docs, str(tmp_path / "ids"), path, end_id=2)
    encode, start = token_output.WordEncoder(path).tokenizer.encode, 0
    for r, text in zip(token_output.read_token_ids(spark, str(tmp_path / "ids")).orderBy("doc_id").collect(), texts, strict=True):
        want = encode(text or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens, r.ids) == (start, len(want), want)
        assert r.ids_crc32 == zlib.crc32(np.array(want, "<u4").tobytes())
        start += len(want)


def test_any_mix_of_white_space_is_encoded_like_the_tokenizer():
    import os

    encoder, draw = token_output.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), random.Random(6)
    texts = ["".join(draw.choices(["  ", " ", "\u00a0", "\n", "\t", "\u3000", "\x1c", "a", "b!", "don't", "é", "Ġ"], k=draw.randint(0, 14))) for _ in range(2000)]
    for text, found in zip(["\u0020\u00a0" * 2, *texts], encoder.encode(["\u0020\u00a0" * 2, *texts])):
        assert found.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_words_that_come_again_are_encoded_once(monkeypatch):
    import os

    monkeypatch.setattr(token_output, "CACHED_WORDS", 40)
    encoder, learned = token_output.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), []
    learn = encoder.learn
    monkeypatch.setattr(encoder, "learn", lambda words: (learned.extend(words), learn(words)))
    for k in range(20):
        text = "On every page " + " ".join(f"word{k}x{i}" for i in range(9))
        assert next(encoder.encode([text])).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert learned.count("every") == 1 and len(encoder.known) + len(encoder.before) <= 40


def test_headings_that_all_articles_share_stay(spark):
    page = "<body><div class='m'>Home</div><div class='t'><h1>Case {0}</h1><h2>Summary</h2><p>Text {0}</p><p>All rights reserved</p></div></body>"
    rows = [(k, f"http://a.example/{k}", page.format(k)) for k in range(9)]
    got = {r.page_id: r.text for r in html_extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"Case {k}\nSummary\nText {k}" for k in range(9)}


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title><script>a='<p>no</p>'</script></head><body><nav><ul><li>Menu</li></ul></nav><div class=\"ad\">Buy</div>"
        "<{0}><h1>Head &amp; line</h1><p>One  <b>two</b>\n three<p>Fo&uuml;r</p>{1}</{0}><div id='comments'><p>Me too</p></div><footer>&copy;</footer></body></html>"
    )
    rows = [(k, f"https://a.example/{k}", page.format("article", "<p>x</p>" * k)) for k in range(4)]
    rows += [(10 + k, f"http://b.example/{k}", page.format("section", "")) for k in range(3)] + [(20, None, None), (21, "http://c.example", "plain &lt; text")]
    got = {r.page_id: r.text for r in html_extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "Head & line\nOne two three\nFoür"
    assert got == {**{k: text + "\nx" * k for k in range(4)}, 10: text, 11: text, 12: text, 20: "", 21: "plain < text"}


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>T</title><meta charset=utf-8><body><p>One<p>Two</html>",
        "<head><title>T</title><div><p>One</p><p>Two</p></div>",
        "<head><title>T</title>One<p>Two",
        "<body><nav><ul><li>Menu<li>More</ul></nav><div><p>One<form><p>Mail<div>Send</div></form><p>Two</div>",
        "<body><div><nav><p>Menu</div><div>One</div><select><option>a<option>b</select><p>Two",
    ],
)
def test_elements_without_end_tags_end_where_html_ends_them(page):
    found = [(slot, text) for slot, text in html_extraction.blocks(page)]
    assert [text for slot, text in found if not any(map(html_extraction.beside, slot.split("/")))] == ["One", "Two"]


def test_marked_elements_without_end_tags():
    page = "<body><p>One<p class='notice'>Cookies<p>Two<ul><li class='share'>Send<li>Three</ul><p>Four"
    marked = {"body/p.notice": ["Cookies"], "body/ul/li.share": ["Send"]}
    found = list(html_extraction.blocks(page))
    assert {slot: [text for at, text in found if at == slot] for slot in marked} == marked
    assert [text for slot, text in found if slot not in marked] == ["One", "Two", "Three", "Four"]


def test_text_of_the_wrapper_is_left_out_whatever_its_name(spark):
    page = (
        "<body><div class='x'><div class='top'>Home</div><h1 class='post-header'>Title {0}</h1><p>Read our terms</p>"
        "<p class='related-work'>Text {0}</p><p>{1}</p><div class='q'>Write to us</div></div></body>"
    )
    rows = [(k, f"http://a.example/{k}", page.format(k, "Often said" if k % 2 else f"Rare {k}")) for k in range(8)]
    got = {r.page_id: r.text for r in html_extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"Title {k}\nText {k}\n" + ("Often said" if k % 2 else f"Rare {k}") for k in range(8)}


def test_rare_templates_of_a_large_host(spark):
    common = "<body><section><p>Post {0}</p></section><div>Imprint</div></body>"
    rare = "<body><div class='m'>Home</div><div class='t'><p>Story {0}</p><p>All rights reserved</p></div></body>"
    rows = [(k, f"http://a.example/{k}", (rare if k % 40 == 7 else common).format(k)) for k in range(200)]
    got = {r.page_id: r.text for r in html_extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"Story {k}" if k % 40 == 7 else f"Post {k}" for k in range(200)}


def same_as_window_by_window(rows, spans, windows, keep):
    """Compares spans with those found by looking up every window of every text."""
    got = {r.doc_id: covered(r.spans, 3000) for r in spans.collect()}
    texts = [text.encode().split() if windows.words else text.encode() for _, text in rows]
    places: dict[object, list[int]] = {}
    for k, text in enumerate(texts):
        for i in range(len(text) - windows.width + 1):
            places.setdefault(tuple(text[i : i + windows.width]), []).append((k, i))
    want = {}
    for k, text in enumerate(texts):
        for i in range(len(text) - windows.width + 1):
            at = places[tuple(text[i : i + windows.width])]
            if {"document": at[0][0] < k, "none": len(at) > 1, "first": at[0] < (k, i)}[keep]:
                want.setdefault(k, np.zeros(3000, bool))[i : i + windows.width] = True
    assert want and got.keys() == want.keys() and all((got[k] == want[k]).all() for k in want)


def test_frequent_passage_in_many_surroundings_is_not_gathered(spark):
    line = " ".join(prose(50, 10))
    rows = [(k, " ".join([*prose(100 + k % 290, 12), line, *prose(1000 + k, 12)])) for k in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for windows, resolve, keep in (
        (Windows(13, 5, True), substring_dedup._first_documents(13), "document"),
        (Windows(80, 32, False), suffix_dedup._repeats(80), "none"),
        (Windows(80, 32, False), suffix_dedup._repeats(80, keep_first=True), "first"),
    ):

        def small(frame, resolve=resolve):
            assert frame["anchor"].value_counts().max() <= 50
            return resolve(frame)

        same_as_window_by_window(rows, shared_spans(docs, windows, small, keep, most=50), windows, keep)


def test_line_said_again_and_again_is_resolved_once(spark):
    rows = [(k, " ".join([*prose(100 + k % 25, 30), *["So it goes on."] * 100, *prose(1000 + k, 30)])) for k in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for windows, resolve, keep in (
        (Windows(13, 5, True), substring_dedup._first_documents(13), "document"),
        (Windows(80, 32, False), suffix_dedup._repeats(80), "none"),
        (Windows(80, 32, False), suffix_dedup._repeats(80, keep_first=True), "first"),
    ):

        def few(frame, resolve=resolve):
            assert frame["segment"].str.len().max() < 400
            return resolve(frame)

        same_as_window_by_window(rows, shared_spans(docs, windows, few, keep), windows, keep)


@pytest.mark.parametrize("across", [True, False])
def test_texts_with_a_common_line_are_not_compared_in_one_task(across):
    line = " ".join(prose(50, 20))
    texts = [" ".join([*prose(100 + k, 12), line, *prose(1000 + k, 12)]) for k in range(50)]
    frame = pd.DataFrame({"doc_id": np.arange(1, 51), "text": texts})
    found = pd.concat(shared_passages._anchors(Windows(13, 5, True), across)(iter([frame])))
    often = found[found.duplicated("anchor", keep=False)]
    assert often["anchor"].value_counts().max() == 50 and often["repeated"].all()
    assert (found[found["apart"] == 0]["anchor"].value_counts() == 1).all() and not often.duplicated(["doc_id", "anchor"]).any()


def test_tasks_get_long_texts_in_small_batches(spark, tmp_path):
    rows = spark.range(0, 60, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 50_000).alias("text"))
    rows.write.parquet(f"{tmp_path}/documents.parquet")

    def sizes(frames):
        for frame in frames:
            yield frame[["doc_id"]].iloc[:1].assign(size=frame["text"].str.len().sum())

    found = table(spark, str(tmp_path), "documents").mapInPandas(sizes, "doc_id long, size long").collect()
    assert sum(r["size"] for r in found) == 60 * 250_000 and max(r["size"] for r in found) < 5_000_000


def test_empty_tables(docs):
    none = docs.limit(0)
    for found in (near_dedup.near_duplicates(none), substring_dedup.passage_report(none), suffix_dedup.string_report(none), sentencepiece_lattice.encode(none)):
        assert found.count() == 0
