"""The text operators against brute-force versions on small, made-up documents with awkward rows among them."""

import math
import os
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesmart.llm import decontamination, language_model, near_duplicates, packing, page_text, quality_rules, sharding, token_store, toxicity, url_filter
from salesmart.llm.tokens import PieceEncoder
from salesmart.session import new_work_folder

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
SCHEMA = "doc_id long, text string, lang string, place string, rule string"  # two columns that operators also make

VOCABULARY = "river stone maple quiet lantern orbit copper meadow violin harbor winter signal basket candle thunder".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "x", "y") for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank and long texts, a repeated row, equal texts, a null key."""
    rows = [(1, None), (2, ""), (3, " \n\t "), (4, prose(1, 80)), (4, prose(1, 80)), (5, prose(1, 80)), (6, "one"), (None, prose(2, 60)), (7, prose(3, 30_000)), (8, "é  ü\n\n a\u00a0b")]
    return documents(spark, rows)


@pytest.fixture(scope="module")
def empty(spark):
    return documents(spark, [])


def shingles(text):
    w = (text or "").lower().split()
    return Counter(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def alike(a, b):
    total = sum((a | b).values())
    return sum((a & b).values()) / total if total else 0


def test_leaks_equal_brute_force(spark, odd, empty):
    items = [(0, prose(10, 20)), (1, prose(11, 45)), (2, "too short"), (3, None), (4, prose(12, 16))]
    broken = items[1][1].split()
    broken[1] = "changed"
    texts = [prose(20, 50) + " " + items[0][1] + " " + prose(21, 9), " ".join(broken) + " end", items[4][1].upper(), prose(22, 100), items[1][1][:100], None, ""]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = set()
    for d, text in enumerate(texts):
        w = (text or "").lower().split()
        for i, item in items:
            n = len((item or "").split())
            if n >= 5 and any(alike(shingles(item), shingles(" ".join(w[s : s + n]))) >= 0.8 for s in range(max(1, len(w) - n + 1))):
                expected.add((d, i))
    docs = documents(spark, list(enumerate(texts)))
    for limit in (64 << 20, 0):  # broadcast and shuffled
        found = decontamination.find_leaks(docs, benchmark, broadcast_bytes=limit).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == expected and len(found) == len(expected) == 3
    assert decontamination.remove_leaks(docs, benchmark).columns == docs.columns
    assert decontamination.remove_leaks(docs, benchmark).count() == len(texts) - 3
    assert decontamination.remove_leaks(odd, benchmark).count() == odd.count()
    assert decontamination.find_leaks(empty, benchmark).count() == decontamination.find_leaks(odd, benchmark.limit(0)).count() == 0


def test_block_index_finds_every_fingerprint_within_the_radius(spark):
    rng = np.random.default_rng(5)
    prints = [int(x) for x in rng.integers(-(2**63), 2**63 - 1, 20)]
    items = spark.createDataFrame([(i, p, [1]) for i, p in enumerate(prints)], "item int, item_print long, item_shingles array<long>")
    index = {(r["item"], r["block"], r["value"]) for r in decontamination._index(items, 19).collect()}
    for i, p in enumerate(prints):
        flipped = p & 2**64 - 1
        for bit in rng.choice(64, 19, replace=False).tolist():
            flipped ^= 1 << bit
        at, found = 0, False
        for block, width in enumerate(decontamination.BLOCK_WIDTHS):
            found |= (i, block, flipped >> at & (1 << width) - 1) in index
            at += width
        assert found


def brute_ppm(train, text, order):
    table = defaultdict(Counter)
    for t in train:
        x = b"\xff" * order + t + b"\xff"
        for i in range(order, len(x)):
            for k in range(order + 1):
                table[x[i - k : i]][x[i]] += 1
    x, score = b"\xff" * order + text + b"\xff", 0.0
    for i in range(order, len(x)):
        gone = set()
        for k in range(order, -1, -1):
            left = {s: n for s, n in table[x[i - k : i]].items() if s not in gone}
            if not left:
                continue
            if x[i] in left:
                score += math.log10((2 * left[x[i]] - 1) / (2 * sum(left.values())))
                break
            score += math.log10(len(left) / (2 * sum(left.values())))
            gone |= set(left)
        else:
            score -= math.log10(256 - len(gone))
    return score


@pytest.mark.parametrize("order", [3, 5])
def test_language_model_equals_a_trie(spark, order):
    texts = ["the cat sat on the mat", "The dog sat on a log", "a cat and the dog", None, "", "zebra the cat", "abracadabra \u00e9"]
    rows = language_model.score_documents(documents(spark, list(enumerate(texts))), F.col("doc_id") >= 5, order=order, block_bytes=40).collect()
    raw = [(t or "").encode().lower() for t in texts]
    tokens = Counter(w for t in raw[:5] for w in [*t.split(), None])
    n, v = sum(tokens.values()), len(tokens)
    assert len(rows) == len(texts)
    for r in rows:
        own = [*raw[r["doc_id"]].split(), None]
        assert r["score"] == pytest.approx(brute_ppm(raw[:5], raw[r["doc_id"]], order))
        assert r["base_score"] == pytest.approx(sum(math.log10((tokens[w] + 1) / (n + v + 1)) for w in own))
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in tokens for w in own), n)


def test_language_model_takes_odd_and_empty_tables(odd, empty):
    assert language_model.score_documents(odd, F.col("doc_id") == 4).count() == odd.count()
    assert language_model.score_documents(empty, F.lit(False)).count() == 0


def test_language_model_does_not_depend_on_the_size_of_blocks(spark, odd):
    def scores(**limits):
        rows = language_model.score_documents(odd, F.col("doc_id") == 5, **limits).collect()
        return sorted((r["doc_id"] or 0, r["n_tokens"], r["n_known"], round(r["base_score"], 6), round(r["score"], 6)) for r in rows)

    assert scores() == scores(block_items=1)


def test_language_model_predicts_the_same_in_small_groups_of_contexts():
    text = prose(7, 3000).encode()
    strings, counts = np.unique(np.concatenate(list(language_model.strings_of(text, 5, most=1000))), return_counts=True)
    assert counts.sum() == len(text) + 1
    pairs = np.zeros((256, 256))
    np.add.at(pairs, ((strings >> np.uint64(8) & np.uint64(0xFF)).astype(int), (strings & np.uint64(0xFF)).astype(int)), counts)
    mixed = np.random.default_rng(1).permutation(len(strings))
    one, many = (language_model.code_lengths_by_context(strings[mixed], counts[mixed], pairs, 5, most) for most in (1 << 19, 10))
    assert np.allclose(one, many) and (one < 0).any()


def test_language_model_lists_a_long_text_in_little_memory():
    text = prose(8, 2000) * 1000
    docs = pa.RecordBatch.from_pydict({"key": [1], "text": [text], "held_out": [False]})
    tracemalloc.start()
    block = language_model.TextBlock(5)
    block.add(docs)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert block.counts.sum() == len(text) + 1
    assert peak < 10 * len(text)  # all strings at once would be 8 bytes for each byte of text, several times over


def test_shards_hold_every_row_once_in_a_stable_random_order(spark, odd, empty):
    docs = documents(spark, [(i, prose(i, 5)) for i in range(500)]).unionByName(odd)

    def written(df, **settings):
        folder = new_work_folder(spark, "test-shards")
        sharding.write_shards(df, folder, 7, **settings)
        return sharding.read_shards(spark, folder, df.schema)

    one = written(docs, bucket_bytes=2000).collect()
    assert Counter((r["doc_id"], r["text"]) for r in one) == Counter((r["doc_id"], r["text"]) for r in docs.collect())
    slots = defaultdict(list)
    for r in one:
        slots[r["shard"]].append((r["slot"], r["doc_id"]))
    assert all(sorted(s for s, _ in v) == list(range(len(v))) for v in slots.values())
    assert any([d for _, d in sorted(v)] != sorted(d or 0 for _, d in v) for v in slots.values())
    again = written(docs.repartition(5), bucket_bytes=2000).collect()
    assert {(r["doc_id"], r["shard"], r["slot"], r["text"]) for r in one} == {(r["doc_id"], r["shard"], r["slot"], r["text"]) for r in again}
    moved = spark.range(2000).select(sharding.shard_of(F.col("id"), 7).alias("a"), sharding.shard_of(F.col("id"), 8).alias("b")).where("a != b").collect()
    assert 150 < len(moved) < 350 and {r["b"] for r in moved} == {7}
    assert written(empty).count() == 0


def test_ordinal_model_orders_grades_and_takes_odd_rows(spark, odd, empty):
    marks = ["", "mild", "mild harsh", "mild harsh vile"]
    rows = [(i, prose(i, 30) + " " + marks[i % 4]) for i in range(800)]
    docs = documents(spark, rows)
    grades = spark.createDataFrame([(i, i % 4) for i in range(600)] + [(None, 3), (5, None)], "doc_id long, severity int")
    model = toxicity.fit_on_sample(docs, grades, "severity")
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    scored = toxicity.score_severity(docs, model).where("doc_id >= 600").collect()
    assert np.mean([r["grade"] == r["doc_id"] % 4 for r in scored]) > 0.95
    assert toxicity.remove_toxic(docs, model).where("doc_id % 4 = 0").count() == 200
    assert toxicity.score_severity(odd, model).where("toxic").count() == 0 and toxicity.remove_toxic(odd, model).count() == odd.count()
    blank = toxicity.fit_on_sample(empty, grades, "severity")
    assert toxicity.remove_toxic(odd, blank).count() == odd.count() and toxicity.score_severity(empty, blank).count() == 0


def test_quality_verdicts_take_columns_with_clashing_names(spark):
    docs = documents(spark, [(i, prose(i, 80)) for i in range(6)]).withColumns({"bad": F.lit(1), "_key": F.lit("x"), "part": F.lit(2), "quality": F.lit(3)})
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, quality int")
    assert quality_rules.judge_quality(docs, labels).where("kept AND bad = 1 AND _key = 'x'").count() == 6
    assert quality_rules.keep_good(docs, labels).columns == docs.columns


def test_text_statistics_equal_brute_force(spark, odd):
    texts = [r["text"] for r in odd.collect()] + ["a b c a b c\nx # y\n\nx # y\n", "a a a a a", "  lead <b> trail  ", "a b c d a b c", "\x1c b", "one two\n \none two"]
    got = quality_rules.text_statistics(documents(spark, list(enumerate(texts)))).orderBy("doc_id").collect()
    for r, text in zip(got, texts, strict=True):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        seen = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        covered = {i + k for i in range(len(w) - 2) if seen[tuple(w[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected, text


def test_quality_rules_find_held_out_junk(spark, odd, empty):
    def text(i):
        words = np.random.default_rng(i).choice([a + b for a in VOCABULARY for b in VOCABULARY], 90).tolist()
        return " ".join(w + "###" for w in words) if i % 5 == 0 else " ".join(words)

    docs = documents(spark, [(i, text(i)) for i in range(600)])
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(400)] + [(None, 0), (3, None)], "doc_id long, quality int")
    judged = quality_rules.judge_quality(docs, labels).collect()
    assert all(r["kept"] == (r["doc_id"] % 5 != 0) for r in judged if r["doc_id"] >= 400)
    assert quality_rules.keep_good(docs, labels).columns == docs.columns
    assert quality_rules.judge_quality(odd, labels.limit(0)).count() == odd.count()
    assert quality_rules.keep_good(empty, labels).count() == 0


def test_page_text_keeps_the_article(spark):
    def page(i, body):
        return (
            f"<html><head><title>t{i}</title><script>var a='</p>{i}';</script></head><body><nav><a href=/>menu {i}</a></nav><div class='ad top'>buy {i}</div>"
            f"<div>Subscribe now</div><div class=main><h1>Title {i}</h1>{body}</div><div id=comments><p>nice {i}</p></div><footer>foot {i}</footer></body></html>"
        )

    rows = [(i, "https://a.example/x", page(i, f"<p>Body  {prose(i, 20)} &amp; more<p><b>Second\n{i}</b> part")) for i in range(12)]
    rows += [(20, None, None), (21, "https://b.example/", ""), (22, "https://b.example/", "plain &lt;text"), (23, "x", "<p>cut <b>off"), (23, "x", "<p>cut <b>off")]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == len(rows)
    text = {r["page_id"]: r["text"] for r in got}
    assert all(text[i] == f"Title {i}\n\nBody {prose(i, 20)} & more\n\nSecond {i} part" for i in range(12))
    assert (text[20], text[21], text[22], text[23]) == ("", "", "plain <text", "cut off")
    assert all(r["n_chars"] == len(r["text"]) for r in got)


def texts_of(spark, sources, url="https://a.example/x"):
    """The main text of each page, all of one host."""
    pages = spark.createDataFrame([(i, url, s) for i, s in enumerate(sources)], "page_id long, url string, html string")
    return [r["text"] for r in page_text.extract_text(pages).orderBy("page_id").collect()]


@pytest.mark.parametrize("around", ['<main class="content has-sidebar">{}</main>', '<div class="post no-comments">{}</div>', '<form action="/">{}</form>'])
def test_an_article_stays_whatever_its_element_is_called(spark, around):
    pages = [f"<body>{around.format(f'<form>find {i}</form><div class=ad>buy {i}</div><p>{prose(i, 30)}</p>')}<nav>menu</nav></body>" for i in range(5)]
    assert texts_of(spark, pages) == [prose(i, 30) for i in range(5)]


def test_headings_stay_whatever_their_id(spark):
    pages = [f'<article><h2 id="cookies">On cookies</h2><p class="related">{prose(i, 30)}</p><h2 id="related-work">Related {i}</h2></article>' for i in range(8)]
    assert texts_of(spark, pages) == [f"On cookies\n\n{prose(i, 30)}\n\nRelated {i}" for i in range(8)]


def test_constant_blocks_go_whatever_the_ids_and_the_first_layout(spark):
    other = [f"<section><table><tr><td>{prose(i, 9)}</td></tr></table></section>" for i in range(2)]
    posts = [f"<div>All rights kept</div><article id=post-{i}><p>{prose(i, 30)}</p></article>" for i in range(20)]
    flat = [f"<div>All rights kept</div><p>{prose(i, 30)}</p>" for i in range(20)]
    for pages in (posts, flat):
        assert texts_of(spark, other + pages) == [prose(0, 9), prose(1, 9)] + [prose(i, 30) for i in range(20)]
    # Copies of one page are no evidence of a template.
    assert texts_of(spark, flat[:1] * 9) == [f"All rights kept\n\n{prose(0, 30)}"] * 9


def test_long_and_deep_trees_are_matched_exactly():
    def tree(*children):
        return [{"parent": -1, "tag": "", "name": ""}, *({"parent": p, "tag": t, "name": n} for p, t, n in children)]

    # Sections and rows in turn; the page has one more section in front, which moves all others on by one.
    rows = [(0, ("section", "div")[i % 2], "abc"[i % 3]) for i in range(400)]
    pairs, partner = page_text.align(tree((0, "section", "new"), *rows), tree(*rows))
    assert (pairs, partner) == (401, [0, -1, *range(1, 401)])
    deep = [(i, "div", "") for i in range(2000)]
    assert page_text.align(tree(*deep), tree(*deep, (2000, "p", ""))) == (2001, list(range(2001)))


def test_templates_tell_side_matter_without_names(spark, monkeypatch):
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(page_text)  # so that workers see the emptied lists
    try:
        monkeypatch.setattr(page_text, "ASIDE_TAGS", frozenset())
        monkeypatch.setattr(page_text, "ASIDE_NAMES", frozenset())
        menu = "<nav><ul><li><a href=/>{0} one</a></li><li><a href=/>{0} two</a></li></ul></nav><div class=x>buy {0} now</div>"
        pages = [menu.format(prose(i, 1)) + f"<h1>Title {i}</h1><div><p>{prose(i, 90)}</p><p>{prose(i + 50, 90)}</p></div><footer>by {i}</footer>" for i in range(12)]
        assert texts_of(spark, pages) == [f"Title {i}\n\n{prose(i, 90)}\n\n{prose(i + 50, 90)}" for i in range(12)]
    finally:
        cloudpickle.unregister_pickle_by_value(page_text)


def test_pages_may_be_nested_deeply_and_hold_many_blocks(spark):
    deep = "<div>" * 10_000 + "deep" + "</div>" * 10_000
    unclosed = "<font>" * 2_000 + "<p>one" * 50
    wide = "".join(f"<div>part {i}</div>" for i in range(3_000))
    assert texts_of(spark, [deep, unclosed, wide]) == ["deep", "\n\n".join(["one"] * 50), "\n\n".join(f"part {i}" for i in range(3_000))]


@pytest.mark.parametrize("driver_links", [100_000, 0])
def test_near_duplicate_classes_equal_brute_force(spark, odd, empty, monkeypatch, driver_links):
    monkeypatch.setattr(near_duplicates, "DRIVER_LINKS", driver_links)
    texts = {}
    for base in range(12):
        words = prose(100 + base, 150).split()
        for copy in range(6):
            texts[base * 10 + copy] = " ".join(words)
            words[(copy * 23 + 7) % 150] = f"new{copy}"  # a chain: neighbours are alike, the ends less so
    texts |= {900: None, 901: "", 902: "a b", 903: "a b", 904: "A  b"}
    bags = {i: shingles(t) for i, t in texts.items()}
    name = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            if i < j and alike(bags[i], bags[j]) >= 0.8:
                old, new = max(name[i], name[j]), min(name[i], name[j])
                name = {k: new if v == old else v for k, v in name.items()}
    found = near_duplicates.near_duplicate_groups(documents(spark, list(texts.items())))
    assert {r["doc_id"]: r["class_id"] for r in found.collect()} == name
    kept = near_duplicates.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert Counter(r["doc_id"] for r in kept.collect()) == Counter([1, 2, 3, 4, 6, None, 7, 8])
    assert near_duplicates.drop_near_duplicates(empty).count() == 0


def edited(text, seed, n=5):
    """A made-up near copy: ``n`` words at random places are changed."""
    words = text.split()
    for at in np.random.default_rng(seed).choice(len(words), n, replace=False):
        words[at] = f"edit{seed}x{at}"
    return " ".join(words)


def long_prose(seed, n):
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 10**6, n))


def test_copies_that_only_their_original_connects_are_one_class(spark):
    original = long_prose(1, 300)
    texts = [edited(original, i) for i in range(400)]
    texts[77] = original
    bags = [near_duplicates.weighted_shingles(t) for t in texts]
    alone = {i for i, b in enumerate(bags) if near_duplicates.similarity(b, bags[77]) < 0.8}
    assert not alone and near_duplicates.similarity(bags[0], bags[1]) < 0.8
    found = near_duplicates.near_duplicate_groups(documents(spark, list(enumerate(texts)))).collect()
    assert len(found) == 400
    assert sum(r["class_id"] != 0 for r in found) <= 2  # a copy may share no band with the original, once in a million


def test_pairs_that_share_a_long_passage_with_all_others_are_found(spark):
    passage = long_prose(2, 245)
    texts = {}
    for i in range(300):
        texts[2 * i] = passage + " " + long_prose(1000 + i, 55)
        texts[2 * i + 1] = edited(texts[2 * i], i)
    found = near_duplicates.near_duplicate_groups(documents(spark, list(texts.items()))).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - i % 2 for i in texts}


@pytest.mark.parametrize("block", [1 << 20, 3000])
def test_blocks_of_a_bucket_leave_no_pair_of_groups_uncompared(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block)
    original = long_prose(3, 100)
    texts = [original] + [edited(original, i, 2) for i in range(12)] + [long_prose(50 + i, 100) for i in range(12)]
    rows = [(str(i).encode(), t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "content binary, text string")
    buckets = table.select("content", F.lit(1).cast("long").alias("band"))
    # Two of the copies are already in a group.
    groups = table.select("content", F.when(F.col("content") == b"2", F.lit(b"1")).otherwise(F.col("content")).alias("group"))
    links = near_duplicates._remaining_links(buckets, groups, table, 0.8)
    merged = {bytes(r["content"]): bytes(r["group"]) for r in near_duplicates._merged(groups, links).collect()}
    assert len({merged[str(i).encode()] for i in range(13)}) == 1 and len(set(merged.values())) == 13


def test_signatures_agree_as_often_as_texts_are_alike():
    a, b = prose(1, 600).split(), prose(1, 600).split()
    b[::40] = ["other"] * len(b[::40])
    x, y = (near_duplicates.weighted_shingles(" ".join(t)) for t in (a, b))
    agree = np.mean(near_duplicates.signature(*x, size=4000) == near_duplicates.signature(*y, size=4000))
    assert agree == pytest.approx(near_duplicates.similarity(x, y), abs=0.04)


@pytest.mark.parametrize("lengths", [[], [5] * 9, [2048, 1, 2047], list(range(1, 2049)), np.random.default_rng(3).integers(1, 1500, 4000).tolist()])
def test_packing_plan_places_everything_tightly(lengths):
    runs = packing.plan_packing(dict(Counter(lengths)), 2048)
    assert Counter(x for n, run in runs for _ in range(n) for x in run) == Counter(lengths)
    assert all(sum(run) <= 2048 for _, run in runs)
    assert sum(n for n, _ in runs) <= 1.01 * sum(lengths) / 2048 + 1


@needs_tokenizer
def test_pieces_encode_like_whole_texts():
    encoder = PieceEncoder(TOKENIZER, cache_size=20)
    texts = [None, "", " ", "  a  b", "a\n b", "x   y z\t q", "\u00e9  \u00fc\n\n\n a", "it's 's", " lead", "trail ", "<|endoftext|> a", prose(1, 50), prose(2, 50)]
    plain = Tokenizer.from_file(TOKENIZER)
    plain.encode_special_tokens = True
    for _ in range(2):
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


@needs_tokenizer
def test_packed_documents_fill_sequences_without_gaps(odd, empty):
    rows = packing.pack_documents(odd, TOKENIZER, capacity=256).collect()
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for place in places.values():
        ends = [a + n for a, n in sorted(place)]
        assert [a for a, _ in sorted(place)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len([r for r in rows if r["piece"] == 0]) == odd.count()
    assert packing.pack_documents(empty, TOKENIZER).count() == 0


def test_coded_ids_round_trip_and_open_anywhere():
    for n in (0, 1, 511, 512, 513, 5000):
        ids = np.random.default_rng(n).choice(np.array([0, 7, 255, 256, 50_256, 70_000, 2**32 - 1], np.uint32), n)
        coded = token_store.CodedIds(token_store.encode_ids(ids))
        assert (coded.all() == ids).all() and len(coded) == n
        assert [coded[i] for i in range(0, n, 37)] == ids[::37].tolist()
    with pytest.raises(IndexError):
        coded[5000]


@needs_tokenizer
def test_token_store_reads_back_in_key_order(spark, odd, empty):
    folder = new_work_folder(spark, "test-tokens")
    token_store.write_tokens(odd, folder, TOKENIZER, end_id=2)
    rows = sorted(token_store.read_tokens(spark, folder).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 4, 5, 6, 7, 8]
    assert [r["start"] for r in rows] == np.cumsum([0, *(r["n_tokens"] for r in rows)])[:-1].tolist()
    assert rows[1]["ids_crc32"] == zlib.crc32(np.array([2], "<u4").tobytes())
    plain = Tokenizer.from_file(TOKENIZER)
    plain.encode_special_tokens = True
    for key, text in [(7, prose(3, 30_000)), (8, "é  ü\n\n a\u00a0b"), (2, "")]:
        ids = [*plain.encode(text, add_special_tokens=False).ids, 2]
        places = [0, len(ids) // 2, len(ids) - 1]
        assert token_store.ids_at(spark, folder, key, places) == [ids[i] for i in places]
    with pytest.raises(KeyError):
        token_store.ids_at(spark, folder, 99, [0])
    folder = new_work_folder(spark, "test-tokens")
    token_store.write_tokens(empty, folder, TOKENIZER, end_id=2)
    assert token_store.read_tokens(spark, folder).count() == 0


def test_url_rules_take_the_longest_fit(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]
    urls = {
        "https://a.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/1#y": ("example.net", "/de/1", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://badexample.com/de/": ("badexample.com", "/de/", None, "allow"),
        "x://example.com/de/?q": ("example.com", "/de/", "example.com/de/", "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    df = spark.createDataFrame([(u, "old") for u in urls], "url string, rule string")
    got = url_filter.filter_urls(df, rules).collect()
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in got} == urls
    assert url_filter.filter_urls(df.limit(0), rules).count() == 0
    assert url_filter.filter_urls(df, []).where("verdict = 'allow'").count() == len(urls)
