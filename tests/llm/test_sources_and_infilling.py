"""Source divergence, fill-in-the-middle texts and source mixing against plain versions; all documents are made up."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from salesmart.llm import infilling, source_divergence, source_mix
from salesmart.session import new_work_folder

SCHEMA = "doc_id long, text string, lang string, source string, copy string, missing long, frames int, at int"
WORDS = "river Stone maple QUIET lantern Ährenfeld copper été harbor winter 川".split()


def documents(spark, rows):
    """Documents with further columns named like ones that the operators make."""
    return spark.createDataFrame([(*r, "x", 1, 2, 3) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    found = []
    for i in range(240):
        source = [None, "", "news", "web", "forum"][i % 5]
        words = rng.choice(WORDS, int(rng.integers(1, 60)), p=np.roll(np.arange(1, 12) / 66, i % 5))
        text = "".join(w + ("\n" if rng.random() < 0.2 else " ") for w in words)
        found.append((i, text, ["en", "de"][i % 7 == 0], source))
    shared = "one text in Many sources\nwith lines"
    found += [(1000 + i, shared, "en", ["web", "news"][i % 9 == 0]) for i in range(40)]
    found += [(2000, None, "en", "web"), (2001, "", None, None), (2002, " \n\t\n", "fr", "silent"), (2003, "<P> stays\nplain", "en", "web"), (2004, "river\n" * 40_000, "de", "web")]
    return found + found[:3]  # repeated rows


def expected_divergence(rows, min_docs=10):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    docs, uses = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        docs[lang or ""].update(set(terms))
        uses[lang or "", source or ""].update(terms)
    found = set()
    for lang, n_docs in docs.items():
        kept = [t for t, n in n_docs.items() if n >= min_docs]
        sources = [s for other, s in uses if other == lang]

        def shares(used):
            return {t: 1 + 10**9 * (used[t] + 2) // (sum(used[k] for k in kept) + 2 * len(kept)) for t in kept}

        share = {s: shares(uses[lang, s]) for s in sources}
        whole = shares(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            def apart(other, terms, mine=share[s]):
                return sum((mine[t] - other[t]) ** 2 // (mine[t] + other[t]) for t in terms)

            pairs = sorted((-apart(share[o], kept), o) for o in sources if o != s)
            marks = sorted((-apart(whole, [t]), t.encode(), t) for t in kept if uses[lang, s][t] and share[s][t] > whole[t])[:10]
            found |= {(lang, s, "pair", o, -v, i + 1) for i, (v, o) in enumerate(pairs)}
            found |= {(lang, s, "term", t, -v, i + 1) for i, (v, _, t) in enumerate(marks)}
    return found


def test_divergence_equals_brute_force(spark, rows):
    found = source_divergence.source_divergence(documents(spark, rows)).select("lang", "source", "part", "item", "value", "rank").collect()
    assert {tuple(r) for r in found} == expected_divergence(rows) and len(found) == len(expected_divergence(rows))
    assert {r["part"] for r in found} == {"pair", "term"}


def test_divergence_passes_totals_on_when_it_holds_many_terms(spark, rows, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(source_divergence, "_HELD_TERMS", 0)
    batch = pa.RecordBatch.from_pylist([{"lang": "en", "text": b"a b a", "copies": [{"source": "x", "n": 2}, {"source": "y", "n": 1}]}])
    found = Counter()
    for part in source_divergence._term_counts(iter([batch, batch])):
        for r in part.to_pylist():
            found[r["source"], r["term"], "docs"] += r["docs"]
            found[r["source"], r["term"], "uses"] += r["uses"]
    assert found["x", b"a", "uses"] == 8 and found["x", b"a", "docs"] == 4 and found["y", b"b", "uses"] == 2


def plain_infilling(doc_id, text, percent=100):
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= percent:
        return len(lines), "plain", None, None, text
    a, b = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h4 % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("frame_bytes, percent", [(1, 100), (50, 100), (64 << 10, 60)])
def test_infilling_equals_plain_version_and_restores(spark, rows, frame_bytes, percent):
    rows = [r for r in rows if r[0] != 2004 or frame_bytes > 1]
    folder = new_work_folder(spark, "frames")
    infilling.write_frames(documents(spark, rows), folder, frame_bytes=frame_bytes)
    made = infilling.fill_in_middle(spark, folder, percent=percent)
    got, expected = Counter(), Counter()
    for r in made.collect():
        text = b"".join(infilling.read_frames(r["frames"])).decode()
        restored = b"".join(infilling.read_frames(infilling.restored_order(r["form"], r["frames"]))).decode()
        got[r["doc_id"], r["n"], r["form"], r["prefix_chars"], r["middle_chars"], text, restored] += 1
    for doc_id, text, *_ in rows:
        expected[(doc_id, *plain_infilling(doc_id, text or "", percent), text or "")] += 1
    assert got == expected
    digests = Counter((r["doc_id"], r["output_sha256"], r["restored_sha256"]) for r in infilling.text_digests(made).collect())
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert digests == Counter({(k[0], sha(k[5]), sha(k[6])): n for k, n in expected.items()})


def test_cut_opens_only_the_frame_that_holds_it():
    import zstandard

    frames = [b"a\nb\n", b"c\nd\n", b"e"]
    text = infilling.FramedText([2, 4, 5], [4, 8, 9], [zstandard.compress(f) for f in frames])
    assert text.after_line(2) == (1, 0) and text.after_line(5) == (3, 0) and not text._open
    assert text.after_line(3) == (1, 2) and list(text._open) == [1]
    assert text.between((0, 0), (1, 2))[0] is text.frames[0]


def test_mix_meets_targets(spark, rows):
    docs = documents(spark, rows)
    mix = source_mix.mix_sources(docs, shards=5, block_words=16)
    found = source_mix.words_taken(mix).collect()
    assert Counter((r["doc_id"], r["size"], r["source"]) for r in found) == Counter((i, len((t or "").split()), s) for i, t, _, s in rows)
    size, taken = Counter(), Counter()
    for r in found:
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert r["taken"] <= 3 * r["size"]
    names = sorted(size, key=lambda s: (s is None, s or ""))
    targets = dict(zip(names, source_mix.weighted_targets([size[s] for s in names], [(5, 2, 1)[i % 3] for i in range(len(names))]), strict=True))
    assert all(abs(taken[s] - targets[s]) <= 1 for s in names) and all(r["target"] == targets[r["source"]] for r in found)
    assert abs(sum(taken.values()) - sum(size.values())) <= len(names)
    again = source_mix.words_taken(source_mix.mix_sources(docs.repartition(7), shards=5, block_words=16))
    assert sorted(map(str, again.collect())) == sorted(map(str, found))

    # Every slot is filled from its start without gaps, and the shards are of equal size.
    slots = defaultdict(list)
    for r in mix.spans.collect():
        slots[r["shard"], r["place"]].append((r["offset"], r["words"]))
    for spans in slots.values():
        spans.sort()
        assert [s for s, _ in spans] == [sum(n for _, n in spans[:i]) for i in range(len(spans))] and sum(n for _, n in spans) <= 16
    for shard in range(5):
        places = sorted(p for s, p in slots if s == shard)
        assert places == list(range(len(places))) and abs(len(places) - len(slots) / 5) <= 1 + len(names)


def test_targets_share_the_excess_again():
    assert source_mix.weighted_targets([10, 1000, 1000], [5, 2, 1]) == pytest.approx([30, 1980 * 2 / 3, 1980 / 3])
    assert source_mix.weighted_targets([0, 5], [5, 1]) == [0, 5]
    assert source_mix.weighted_targets([0], [1]) == [0] and source_mix.weighted_targets([], []) == []


def test_permutation_is_one_to_one():
    for size in (1, 2, 3, 100, 4097):
        assert sorted(source_mix.permuted(np.arange(size), size, [1, 2])) == list(range(size))


def test_empty_tables(spark):
    empty = documents(spark, [])
    folder = new_work_folder(spark, "frames")
    infilling.write_frames(empty, folder)
    assert infilling.text_digests(infilling.fill_in_middle(spark, folder)).count() == 0
    assert source_divergence.source_divergence(empty).count() == 0
    assert source_mix.words_taken(source_mix.mix_sources(empty)).count() == 0
    silent = documents(spark, [(1, None, "en", None), (2, " ", "en", "a")])
    assert [r["taken"] for r in source_mix.words_taken(source_mix.mix_sources(silent)).collect()] == [0, 0]
    assert {(r["part"], r["value"]) for r in source_divergence.source_divergence(silent).collect()} == {("pair", 0)}
