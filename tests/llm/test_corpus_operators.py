"""The corpus operators on small tables built here, odd rows included. All texts are made up for these tests."""

import collections
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from streamtally.llm import (decontaminate, language, lines, mixing, quality_model, quality_rules, sharding, simhash,
                             toxicity, url_rules)
from streamtally.llm.arrow import xxh64_spans
from streamtally.llm.components import connected_components
from streamtally.llm.rows import with_row_key

SCHEMA = "doc_id long, text string, lang string, source string, shard int, size long, component_id string"
ENGLISH = "the water under that bridge has been flowing toward the northern harbour since winter ended and people watch".split()
GERMAN = "während der letzten jahre haben viele menschen zwischen den städten häufig überlegt warum züge später fahren".split()


def prose(words, seed, n=60):
    picked = random.Random(seed)
    return " ".join(picked.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Two languages, with null, empty and long texts, rows repeated whole, and columns named like results."""
    rows = [(k, prose(ENGLISH if k % 2 else GERMAN, k), "en" if k % 2 else "de", f"s{k % 3}", 7, 7, "x") for k in range(60)]
    rows += [(100, None, "en", None, 0, 0, "x"), (101, "", None, "s0", 0, 0, None), (None, prose(ENGLISH, 1), "en", "s1", 0, 0, "x"),
             (102, prose(ENGLISH, 5, 30_000), "en", "s2", 0, 0, "x"), (103, "12 34 !!", None, "s2", 0, 0, "x"), rows[3], rows[3]]
    return spark.createDataFrame(rows, SCHEMA).repartition(4).checkpoint()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_languages(docs, none):
    model = language.fit(docs)
    found = {(r["doc_id"], r["text"]): r for r in language.identify(docs, model).collect()}
    assert all(r["lang_pred"] == ("en" if i % 2 else "de") for (i, _), r in found.items() if i is not None and i < 60)
    assert {found[i, t]["lang_pred"] for i, t in ((100, None), (101, ""), (103, "12 34 !!"))} == {"und"}
    kept = language.in_known_language(docs, model)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3
    foreign = language.judge(pa.array(["жизнь продолжается " * 20]), model)
    assert foreign[2].all()
    assert language.in_known_language(docs, language.fit(none)).count() == 0
    assert language.in_known_language(none, model).count() == 0


def test_language_models_keep_rare_letters(spark):
    picked = random.Random(7)
    texts = ["".join(chr(0x4E00 + picked.randrange(3000)) for _ in range(30_000)) for _ in range(5)]
    frame = spark.createDataFrame([(t, "zh") for t in texts], "text string, lang string")
    for model, order in ((language.fit(frame), 4), (toxicity.restoring_model(frame), 3)):
        keys, n = np.unique(language.gram_keys(pa.array(texts), order)[0], return_counts=True)
        whole = language.kneser_ney({"zh": (keys, n.astype(float))}, order)
        assert len(keys) > 100_000 and np.array_equal(model.keys[-1], keys)
        assert np.allclose(model.score(keys), whole.score(keys)) and np.allclose(model.limit, whole.limit)


def test_language_model_sums_to_one():
    keys, _ = language.gram_keys(pa.array([prose(ENGLISH, 2, 500)]))
    model = language.kneser_ney({"en": np.unique(keys, return_counts=True)})
    letters = [ord(c) for c in set(" ".join(ENGLISH))]
    context = np.uint64((ord("t") << 32) | (ord("h") << 16) | ord("e")) << np.uint64(16)
    chances = np.exp(model.score(np.array([context | np.uint64(c) for c in letters])))
    assert 0.9 < chances.sum() <= 1.0001


def statistics_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    often = collections.Counter(windows)
    covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    full = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(full) - len(set(full)), len(covered))


def test_text_statistics(spark, docs):
    picked = random.Random(1)
    texts = [None, "", " \n ", "a", "a b c", "a a a a", "x\nx\n\ny\n x"] + [
        "".join(picked.choice(["a ", "b ", "é# ", "c\n", "\x0b|", " ", "d e f "]) for _ in range(40)) for _ in range(60)]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    for row in quality_rules.text_statistics(rows).collect():
        assert tuple(row[n] for n in names) == statistics_by_hand(texts[row["doc_id"]]), repr(texts[row["doc_id"]])


def test_rules_judge(spark, none):
    good = [(k, " ".join(f"{w}{random.Random(k * 99 + i).choice('abcdefgh')}" for i, w in enumerate(ENGLISH * 5))) for k in range(200)]
    bad = [(1000 + k, re.sub(" ", "### ", t)) for k, t in good[:20]]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string")
    judged = quality_rules.judge(quality_rules.text_statistics(rows, keep=["doc_id"])).collect()
    assert all(r["kept"] == (r["doc_id"] < 1000) for r in judged)
    assert quality_rules.judge(quality_rules.text_statistics(none, keep=["doc_id"])).count() == 0


def test_shards(docs, none):
    rows = sharding.interleave(docs, 5).collect()
    shards = collections.defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r["slot"])
    assert len(rows) == docs.count() and all(sorted(s) == list(range(len(s))) for s in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    for source in ("s0", "s1", "s2"):
        own = collections.Counter(r["shard"] for r in rows if r["source"] == source)
        assert max(own[s] for s in range(5)) - min(own[s] for s in range(5)) <= 2
    assert sharding.interleave(none, 5).count() == 0


def test_quality_classifier(spark):
    rows = [(k, prose(ENGLISH, k) if k % 3 else re.sub(" ", "$$ ", prose(ENGLISH, k)), int(k % 3 > 0)) for k in range(300)]
    rows += [(900, None, 1), (901, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label int")
    scored = quality_model.with_quality(frame, quality_model.fit(frame.where("doc_id % 5 != 0"), "label", "doc_id")).collect()
    held = [r for r in scored if r["doc_id"] % 5 == 0 and r["doc_id"] < 300]
    assert sum((r["score"] > 0.5) == (r["label"] == 1) for r in held) >= 0.95 * len(held)
    assert all(0 <= r["score"] <= 1 for r in scored)
    assert quality_model.fit(frame.limit(0), "label", "doc_id").start == 0


def test_places_of_letter_sequences_equal_a_binary_search():
    grams, _ = language.gram_keys(pa.array([prose(ENGLISH, 1, 3_000), prose(GERMAN, 2, 3_000)]))
    keys, counts = np.unique(grams, return_counts=True)
    model = language.kneser_ney({"en": (keys[::2], counts[::2].astype(float)), "de": (keys[::3], counts[::3].astype(float))})
    known = np.isin(grams, model.keys[-1])
    assert 0 < known.sum() < len(grams)
    assert (model._places(grams)[known] == np.searchsorted(model.keys[-1], grams[known])).all()


def test_word_counts(spark):
    texts = [None, "", " ", "one", " two\u00a0two\x0bthree\n", "a\x1cb  c", "x", "\ty"]
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string").coalesce(1)
    found = {r["k"]: r["size"] for r in mixing.with_word_count(rows, keep=["k"]).collect()}
    assert found == {k: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for k, t in enumerate(texts)}


def test_factorisation_equals_sum_over_pairs():
    rng = np.random.default_rng(1)
    model = quality_model.FactorisationMachine(0.1, rng.normal(size=quality_model.BUCKETS), rng.normal(size=(quality_model.BUCKETS, 3)))
    words, firsts, structure = quality_model.features(pa.array(["one two two", "", "Three!"]))
    for k, score in enumerate(model.score(words, firsts, structure)):
        own = words[firsts[k]:firsts[k + 1]]
        items = [(w, 1 / len(own)) for w in own] + [(s, 1.0) for s in structure[k]]
        total = model.start + sum(model.weights[i] * x for i, x in items)
        total += sum(model.factors[i] @ model.factors[j] * x * y for a, (i, x) in enumerate(items) for j, y in items[a + 1:])
        assert np.isclose(score, 1 / (1 + np.exp(-total)))


def fingerprint_by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    parts = [" ".join(words[k:k + 4]) for k in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(docs):
    for row in simhash.with_fingerprint(docs).collect():
        assert row["fingerprint"] % (1 << 64) == fingerprint_by_hand(row["text"])


def test_spans_are_hashed_like_single_texts():
    data = np.random.default_rng(3).integers(0, 256, 600).astype(np.uint8)
    lengths = np.concatenate([np.repeat(np.arange(110), 20), [500, 0, 33]])
    starts = np.arange(len(lengths)) * 7 % (601 - lengths)
    wanted = [xxhash.xxh64_intdigest(data[a:a + n].tobytes(), 42) for a, n in zip(starts.tolist(), lengths.tolist())]
    assert xxh64_spans(data, starts, lengths, 42).tolist() == wanted


def test_fingerprints_of_many_texts_at_once():
    picked = random.Random(5)
    texts = [None, "", " \n", "a", "\x0bÄ b\x1cC  d\te"] + ["".join(picked.choices("aB É\n\t", k=picked.randint(0, 80))) for _ in range(300)]
    texts.append(prose(ENGLISH, 9, 2_000))
    found = simhash.fingerprints(pa.array(texts).slice(1)).view(np.uint64).tolist()
    assert found == [fingerprint_by_hand(t) for t in texts[1:]]


@pytest.mark.parametrize("grid", [None, simhash.Grid(2, (1, 1, 0)), simhash.Grid(4, (1, 1, 0)), simhash.Grid(8, (2, 1))])
def test_close_pairs_equal_brute_force(spark, grid):
    picked = random.Random(4)
    values = [0, -1, 1, -(1 << 63)] + [picked.getrandbits(64) - (1 << 63) for _ in range(60)]
    values += [v ^ sum(1 << b for b in picked.sample(range(63), picked.randint(1, 6))) for v in values for _ in range(3)]
    wanted = {(a, b) for a in set(values) for b in set(values) if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4}
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    assert {tuple(r) for r in simhash.close_pairs(rows, 4, grid).collect()} == wanted


@pytest.mark.parametrize("shared", [2, 3, 4])
def test_blocks_shared_by_close_pairs_find_them_all(spark, shared):
    picked = random.Random(shared)
    values = {0, -1, 1, -(1 << 63)} | {picked.getrandbits(64) - (1 << 63) for _ in range(40)}
    values |= {v ^ sum(1 << b for b in picked.sample(range(63), picked.randint(1, 6))) for v in values for _ in range(4)}
    wanted = {(a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 4}
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    assert {tuple(r) for r in simhash.close_pairs(rows, 4, simhash.Grid(2, (0,) * (4 + shared), shared)).collect()} == wanted


def test_work_for_a_fingerprint_hardly_grows_with_their_number():
    cost = lambda n: simhash.grid_for(n, 4).cost(n)
    assert cost(3_000_000) < 4 * cost(50_000)


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (3, 2), (200, 201)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert found == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 140)}, 200: 200, 201: 200}


def test_one_document_of_each_group(docs, none):
    kept = simhash.one_of_each(docs)
    rows = [tuple(r) for r in kept.collect()]
    assert kept.columns == docs.columns and len(rows) == len(set(rows))
    assert {r[0] for r in rows} >= {k for k in range(60)} and len([r for r in rows if r[1] in (None, "")]) == 1
    assert None not in {r[0] for r in rows}
    assert simhash.one_of_each(none).count() == 0


def test_targets_are_capped_and_shared_again():
    targets = mixing.source_targets({"a": 10, "b": 1000, None: 500, "c": 0}, (3, 1, 2), 1.5, 2.0)
    assert targets["a"] == 20 and targets["c"] == 0 and np.isclose(sum(targets.values()), 1.5 * 1510)
    assert all(targets[s] <= 2 * n for s, n in {"a": 10, "b": 1000, None: 500}.items())


def test_flight_keeps_totals():
    rng = np.random.default_rng(3)
    sizes, chances = rng.integers(1, 900, 500).astype(float), np.full(500, 0.3)
    flown = mixing.fly(chances, sizes)
    assert np.isclose(flown.sum(), 150) and np.isclose(flown @ sizes, 0.3 * sizes.sum())
    assert ((flown > 0) & (flown < 1)).sum() <= 2
    assert abs(mixing.land(chances, sizes) @ sizes - 0.3 * sizes.sum()) < 30


def test_mix(spark, docs, none):
    rows = spark.createDataFrame([(k, f"s{k % 4}" if k % 4 else None, 10 + k % 90) for k in range(6000)], "doc_id long, source string, size long")
    taken = mixing.copies(rows, ["doc_id"]).groupBy("source").agg(
        F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("taken"), F.max("copies").alias("most"), F.count("*").alias("n"))
    for r in taken.collect():
        assert abs(r["taken"] - r["target"]) <= 0.002 * r["target"] and r["most"] <= 2 and r["n"] == 1500
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert sorted(map(repr, mixed.collect())) == sorted(map(repr, mixing.mix(docs).collect()))
    assert mixing.mix(none).count() == 0


def test_toxicity_of_disguised_words(spark, none):
    insult = ["grumblefoot", "nastywort"]
    rows = [(k, prose(ENGLISH, k, 30) + (f" {insult[k // 5 % 2]} " if k % 5 == 0 else " ") + prose(ENGLISH, -k, 9), int(k % 5 == 0)) for k in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame, frame, "toxic", "doc_id")
    texts = ["you grumblef00t", "a N@stywort!", "g r u m b l e f o o t", "nastyyywort", "the clean water", "", None, "a 1 b 2 c 3"]
    scores = model.score(pa.array(texts))
    assert (scores[:4] > 0.3).all() and (scores[4:] < 0.3).all()
    hidden = ["grumblef" + "o" * 40 + "t", "wat3r,grumblef00t,br1dge", "harb0ur/n@stywort/w1nter", "th3;grumblef00t!;br1dge",
              "t h a t g r u m b l e f o o t", "t.h.a.t.n.a.s.t.y.w.o.r.t",
              " ".join("thewaterunderthatbridgehasbeenflowingnastyworttowardthenorthernharbour")]
    assert (model.score(pa.array(hidden)) > 0.3).all()
    harmless = [" ".join("thewaterunderthatbridgehasbeenflowing"), "wat3r,br1dge,harb0ur/w1nter", "w" + "a" * 90 + "ter"]
    assert (model.score(pa.array(harmless)) < 0.3).all()
    assert toxicity.fit(frame, frame.where("toxic = 0"), "toxic", "doc_id").score(pa.array(texts)).max() == 0


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_similarity_of_lines_equals_that_of_their_shingle_sets(spark, least):
    picked = random.Random(6)
    texts = ["abc", "abc\0", "abc\0\0\0\0\0", "abcdefgh", "xabcdefgh", "aaaaaaaaaaaa", "aaaaaaaaa", "ä", "äääääää", prose(ENGLISH, 1)]
    texts += [t[:k] + "#" + t[k:] for t in texts[-1:] for k in picked.sample(range(len(t)), 6)]
    sets = [{t[k:k + 8] for k in range(max(len(t) - 7, 1))} for t in (t.encode() for t in texts)]
    pairs = [(a, b) for a in range(len(texts)) for b in range(a + 1)]
    rows = spark.createDataFrame([(a, b, texts[a], texts[b]) for a, b in pairs], "a long, b long, text_a string, text_b string")
    wanted = {(a, b) for a, b in pairs if len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b])}
    assert {tuple(r) for r in lines.similar(rows, least).collect()} == wanted


def test_repeated_lines(spark, none):
    line = "the northern harbour was closed for most of the long winter because of heavy ice and strong wind"
    near = line.replace("strong wind", "strong winds")
    rows = [(1, f"{line}\nfirst text stands here"), (2, f"{near}\nsecond\n\nsecond"), (3, f"other\n  {line.upper()}  "), (4, None), (5, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"]: r["dropped"] for r in lines.repeated_lines(frame).collect()} == {1: [], 2: [0, 3], 3: [1], 4: [], 5: []}
    cleaned = {r["doc_id"]: r["text"] for r in lines.without_repeated_lines(frame).collect()}
    assert cleaned == {1: rows[0][1], 2: "second\n", 3: "other", 4: None, 5: ""}
    assert lines.repeated_lines(none).count() == 0


def test_large_group_of_near_copies_is_one_component(spark):
    picked = random.Random(3)
    base = prose(ENGLISH, 9, 50).split()
    texts = []
    for k in range(80):
        words = list(base)
        for place in picked.sample(range(50), 2):
            words[place] = f"w{picked.randrange(10_000)}"
        texts.append(" ".join(words))
    texts += [prose(ENGLISH, 100 + k, 50) for k in range(20)]
    shingles = [{t[i:i + lines.SHINGLE] for i in range(len(t) - lines.SHINGLE + 1)} for t in texts]
    group = list(range(len(texts)))
    for i, one in enumerate(shingles):
        for j, two in enumerate(shingles[:i]):
            if len(one & two) >= 0.8 * len(one | two):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    dropped = {r["doc_id"]: bool(r["dropped"]) for r in lines.repeated_lines(frame).collect()}
    assert dropped == {k: g != k for k, g in enumerate(group)}


def test_signatures_agree_as_often_as_shingles():
    one, two = prose(ENGLISH, 1, 400), prose(ENGLISH, 1, 360) + " " + prose(ENGLISH, 2, 40)
    a, b, short, same = lines.signatures(pa.array([one, two, "ab", "ab"]))
    sets = [{t[i:i + lines.SHINGLE] for i in range(len(t) - lines.SHINGLE + 1)} for t in (one, two)]
    assert abs((a == b).mean() - len(sets[0] & sets[1]) / len(sets[0] | sets[1])) < 0.25
    assert (short == same).all() and not (short == a).any()


def test_benchmark_leaks(spark, docs, none):
    picked = random.Random(8)
    pool = [f"w{k}x" for k in range(400)]
    items = [(k, " ".join(picked.choice(pool) for _ in range(picked.randint(15, 40)))) for k in range(40)] + [(None, "no id here at all"), (99, "the"), (98, None)]
    def edited(text, edits):
        words = text.split()
        for at in picked.sample(range(len(words)), edits):
            words[at] = picked.choice(["", "new", words[at] + " added"])
        return " ".join(words)
    rows, wanted = [(k, prose(ENGLISH, k)) for k in range(100)], set()
    for k in range(40):
        for edits in (0, 1, 2):
            rows.append((1000 + 10 * k + edits, f"{prose(pool, 500 + k, 7)} {edited(items[k][1], edits)} {prose(pool, 600 + k, 50)}"))
            wanted.add((1000 + 10 * k + edits, k))
    frame, bench = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(frame, bench, "doc_id").collect()}
    assert len(found & wanted) >= 0.97 * len(wanted) and not found - wanted
    assert {p for p in wanted if p[0] % 10 == 0} <= found
    assert {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(frame, bench, "doc_id", block=15).collect()} == found
    assert decontaminate.without_leaks(docs, bench).count() == docs.count()
    assert decontaminate.without_leaks(docs, none.select(F.col("doc_id").alias("item_id"), "text")).count() == docs.count()


def test_every_passage_within_the_allowed_edits_is_found():
    picked = random.Random(2)
    def word():
        return f"w{picked.randrange(3000)}x"
    items = [(k, [word() for _ in range(5 + k % 26)]) for k in range(780)]
    index = decontaminate.PassageIndex([(k, " ".join(words)) for k, words in items], 0.2)
    texts = []
    for _, words in items:
        edited = list(words)
        for at in picked.sample(range(len(words)), len(words) // 5):
            edited[at] = picked.choice(["", "new", words[at] + " added"])
        texts.append(" ".join([*(word() for _ in range(picked.randrange(9))), *edited, *(word() for _ in range(20))]))
    found = index.matches(pa.array(texts))
    assert [k for k, own in enumerate(found) if k not in dict(own)] == []


def test_passages_equal_brute_force():
    picked = random.Random(3)
    items = [(k, " ".join(picked.choices("abcdef", k=picked.randint(5, 16)))) for k in range(60)]
    texts = ["", "a", *(" ".join(picked.choices("abcdef", k=picked.randint(2, 60))) for _ in range(80))]
    words, firsts = decontaminate.tokens(pa.array(texts))
    for share in (0.0, 0.2, 0.4):
        index = decontaminate.PassageIndex(items, share)
        wanted = [[(k, edits) for k, item in enumerate(index.words)
                   if (edits := decontaminate.passage_edits(item, words[i:j])) <= int(share * len(item))]
                  for i, j in zip(firsts, firsts[1:])]
        assert index.matches(pa.array(texts)) == wanted


def test_url_rules(spark):
    rules = [url_rules.HostRule("org", "/", "allow"), url_rules.HostRule("a.org", "/x/", "block")]
    urls = [None, "", "no scheme", "http://A.ORG", "http://a.org/x/1", "http://m.a.org/x/?q", "http://ba.org/x/", "http://z.net/x/9", "http://z.net/y"]
    rows = [(k, u) for k, u in enumerate(urls)] + [(100 + k, f"http://a.org/{'x' if k % 2 else 'y'}/{k}") for k in range(60)]
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert [found[k] for k in range(9)] == [(None, "allow")] * 3 + [(None, "allow"), ("a.org/x/", "block"), ("a.org/x/", "block"), ("org/", "allow"), (None, "block"), (None, "allow")]
    assert url_rules.judge(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_url_rules_beside_a_site_with_many_shared_tokens(spark):
    """A blocked site whose URLs share 14 tokens must not push out less certain combinations; hosts are made up."""
    rules = [url_rules.HostRule("bad.example", "/", "block"), url_rules.HostRule("mixed.example", "/", "allow"),
             url_rules.HostRule("mixed.example", "/b", "block")]
    deep = "/".join(f"part{chr(97 + k)}" for k in range(12))
    urls = [f"http://bad.example/{deep}/{k}" for k in range(300)]
    urls += [f"http://mixed.example/{'b' if k % 5 else 'a'}/casino/bonus" for k in range(50)]  # together 80% blocked
    urls += [f"http://mixed.example/a/{word}/{k}" for word in ("casino", "bonus") for k in range(40)]
    asked = ["http://new.test/casino/bonus", "http://new.test/casino", "http://new.test/bonus", "http://new.test/parta"]
    frame = spark.createDataFrame(list(enumerate(asked + urls)), "page_id long, url string")
    found = {r["page_id"]: r["verdict"] for r in url_rules.judge(frame, rules).where("page_id < 4").collect()}
    assert found == {0: "block", 1: "allow", 2: "allow", 3: "block"}


def test_minimal_combinations(spark):
    picked = random.Random(6)
    sets = {frozenset(picked.sample("abcdefghij", picked.choice((2, 3, 4, 5, 6)))) for _ in range(150)}
    frame = spark.createDataFrame([(sorted(s), min(s)) for s in sets], "items array<string>, first string")
    assert {frozenset(r["items"]) for r in url_rules.minimal(frame).collect()} == {s for s in sets if not any(o < s for o in sets)}


def test_line_sketches_never_rule_out_similar_lines(spark):
    """Large bands are compared in cells; all pairs of similar lines must come through, most others must not."""
    rng = random.Random(5)
    base = [rng.choice("abcdefghij") for _ in range(300)]
    texts = ["ab", "ab ", "x" * 5000]
    for _ in range(60):
        line = list(base)
        for _ in range(rng.choice((1, 2, 3, 12, 25))):
            line[rng.randrange(len(line))] = rng.choice("klmnop")
        texts.append("".join(line))
    sets = [{t[i:i + lines.SHINGLE] for i in range(max(len(t) - lines.SHINGLE + 1, 1))} for t in texts]
    pairs = [(a, b) for b in range(len(texts)) for a in range(b)]
    similar = {(a, b) for a, b in pairs if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])}
    frame = spark.createDataFrame(list(enumerate(texts)), "line long, text string")
    sketches = lines.with_sketches(frame)
    assert {r["line"]: r["shingles"] for r in sketches.collect()} == {k: len(s) for k, s in enumerate(sets)}
    for n in (len(texts), 3 * lines.CELL_LINES):  # one cell, and a grid of three by three
        members = frame.select(F.lit(1).alias("band"), "line", F.col("line").alias("group"), F.lit(n).cast("long").alias("n"))
        near = {(r["a"], r["b"]) for r in lines.close_pairs(members, sketches, 0.8).collect()}
        assert similar <= near and len(near) < len(pairs) / 2


def test_disguises_at_the_end_of_words_and_short_spaced_words(spark):
    insult = ["grumblefoot", "zat"]
    rows = [(k, prose(ENGLISH, k, 30) + (f" {insult[k // 5 % 2]} " if k % 5 == 0 else " ") + prose(ENGLISH, -k, 9), int(k % 5 == 0)) for k in range(400)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(frame, frame, "toxic", "doc_id")
    assert (model.score(pa.array(["you grumblefoo7", "grumblef007", "a za7", "z a t", "that is z a t"])) > 0.3).all()
    assert (model.score(pa.array(["water!", "bridge 7", "harbour2", "a b"])) < 0.3).all()


def test_short_benchmark_items_match_whole_lines(spark):
    items = spark.createDataFrame([(1, "Paris"), (2, "the year 1789"), (3, "..."), (4, "paris"), (5, "")], "item_id long, text string")
    texts = ["We saw Paris.", "first\n Paris! \nlast", "It was the year 1789 then", "The year 1789", "the year\n1789", "", None, "Paris"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {(r["doc_id"], r["item_id"], r["edits"]) for r in decontaminate.find_leaks(rows, items, "doc_id").collect()}
    assert found == {(1, 1, 0), (1, 4, 0), (3, 2, 0), (7, 1, 0), (7, 4, 0)}


def test_url_rules_on_long_shared_paths(spark):
    """Half of a site's URLs are blocked, and all share 24 parts of their path; the site is made up."""
    shared = "/".join(f"part{chr(97 + k)}" for k in range(24))
    rules = [url_rules.HostRule("a.example", "/", "allow"), url_rules.HostRule("a.example", "/no", "block")]
    urls = [f"http://a.example/{'no' if k % 2 else 'yes'}/{shared}/{'games/' * (k % 4 > 1)}{k}" for k in range(400)]
    frame = spark.createDataFrame(list(enumerate([*urls, f"http://b.example/{shared}"])), "page_id long, url string")
    assert url_rules.judge(frame, rules).where("page_id = 400").first()["verdict"] == "allow"


def test_row_keys_tell_nulls_apart(spark):
    rows = spark.createDataFrame([("a", None, {"k": 1}), (None, "a", {"k": 1}), ("a", None, {"k": 2}), ("a", None, None), ("a", None, {"k": 1})],
                                 "x string, y string, m map<string,int>")
    assert with_row_key(rows).select("_row_a").distinct().count() == with_row_key(rows).select("_row_b").distinct().count() == 4


def test_prose_with_figures_and_marked_scripts_is_kept(spark):
    pick = random.Random(2)
    hindi = "नदी के किनारे पुराने शहर में लोगों ने वर्षों तक पुल बनाने की बात की और फिर काम शुरू हुआ".split()
    texts = [" ".join(f"{pick.choice(ENGLISH)} {pick.choice(ENGLISH)} {pick.randrange(1000, 2000)}" for _ in range(60)) for _ in range(20)]
    texts += [" ".join(pick.choice(hindi) + pick.choice("अआकखगघ") for _ in range(90)) for _ in range(20)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert quality_rules.judge(quality_rules.text_statistics(rows)).where("kept").count() == 40
