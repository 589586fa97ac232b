"""The text-preparation operators against brute-force versions.

All rows are made up for the tests.  They hold nulls, empty and long texts,
ties, repeated rows and columns whose names clash with those of results.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from lastro.llm import bpe, exact_dedup, language_id, lm_scoring, near_dedup, packing, passage_dedup, sharding, top_k, url_filter

SCHEMA = "doc_id long, text string, lang string, kept int, score string, _x int"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho".split()


def _texts():
    rng = random.Random(5)
    line = "this line stands in very many of the documents and is longer than fifty bytes. "
    texts = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 90))) for _ in range(60)]
    texts += [line + t for t in texts[:15]] + [t + " " + line for t in texts[15:25]] + texts[:10] + [texts[0]] * 30
    return texts + [None, "", None, " \n", "é" * 40, "日本語 " * 30, "a" * 300, "-" * 120, " ".join(rng.choice(WORDS) for _ in range(9000))]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, 1, "x", None) for i, t in enumerate(texts)], SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return bpe.default_vocabulary()


def test_equal_texts(docs, none, texts):
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    rows = exact_dedup.equal_text_groups(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        same = groups[texts[r.doc_id] or ""]
        assert (r.text, r.keep_id, r.group_size, r.kept) == (texts[r.doc_id], max(same), len(same), r.doc_id == max(same))
    assert exact_dedup.equal_text_groups(none).count() == 0


def test_equal_texts_with_null_and_repeated_ids(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "a"), (None, "b"), (1, "c"), (1, "c")], "doc_id long, text string")
    rows = exact_dedup.equal_text_groups(docs, keep_text=False).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows) == Counter(
        [(None, 1, 2, False), (1, 1, 2, True), (None, None, 1, True), (1, 1, 2, True), (1, 1, 2, True)]
    )


def _fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    values = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values)) if values else 0


def _components(prints, radius):
    parent = list(range(len(prints)))

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                a, b = sorted((top(i), top(j)))
                parent[b] = a
    return [top(i) for i in range(len(prints))]


def test_near_duplicates(docs, none, texts):
    prints = [_fingerprint(t) for t in texts]
    expected = _components(prints, 3)
    rows = {r.doc_id: r for r in near_dedup.near_duplicate_groups(docs).collect()}
    assert {i: r.fingerprint % 2**64 for i, r in rows.items()} == dict(enumerate(prints))
    assert {i: r.component_id for i, r in rows.items()} == dict(enumerate(expected))
    assert near_dedup.near_duplicate_groups(none).count() == 0
    left = near_dedup.one_of_each_group(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(expected)


def test_near_duplicates_with_repeated_ids(spark):
    copied, clean = " ".join(WORDS), " ".join(WORDS[::-1])
    docs = spark.createDataFrame([(1, copied), (2, copied), (2, clean), (None, clean)], "doc_id long, text string")
    left = near_dedup.one_of_each_group(docs).collect()
    assert {(r.doc_id, r.text) for r in left} == {(1, copied), (2, clean), (None, clean)}


@pytest.mark.parametrize("limit", [20_000, 7])
def test_near_links_of_dense_fingerprints(spark, limit):
    rng = random.Random(2)
    values = {0, 1, 2**63}
    while len(values) < 300:  # chains and clusters a few bits apart
        values.add(rng.choice(sorted(values)) ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(1, 5))))
    values = sorted(v % 2**64 for v in values)
    prints = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "fingerprint long")
    links = near_dedup.near_links(prints, 3, limit).collect()
    place = {v: i for i, v in enumerate(values)}
    assert all((r.src ^ r.dst) != 0 for r in links)
    parent = list(range(len(values)))
    for r in links:
        a, b = place[r.src % 2**64], place[r.dst % 2**64]
        parent = [parent[b] if p == parent[a] else p for p in parent]
    expected = _components(values, 3)
    assert len({*zip(parent, expected)}) == len(set(parent)) == len(set(expected))


def test_repeated_passages(docs, none, texts):
    first, expected = {}, {}
    for i, t in enumerate(texts):
        raw = (t or "").encode()
        gone = bytearray(len(raw))
        for at in range(len(raw) - 49):
            if first.setdefault(raw[at : at + 50], i) < i:
                gone[at : at + 50] = b"\1" * 50
        spans = sum(g and (not at or not gone[at - 1]) for at, g in enumerate(gone))
        expected[i] = (bytes(b for b, g in zip(raw, gone) if not g), len(raw), sum(gone), spans)
    rows = passage_dedup.without_repeated_passages(docs).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in rows} == expected
    assert {r.doc_id: r.text for r in rows} == dict(enumerate(texts))
    rows = passage_dedup.without_repeated_passages(docs, as_text=True).collect()
    assert {r.doc_id: (r.kept, r.n_removed) for r in rows} == {i: (e[0].decode(), e[2]) for i, e in expected.items()}
    assert passage_dedup.without_repeated_passages(none).count() == 0


def test_cuts_leave_no_part_of_a_character(spark):
    # the second bytes of é and ѩ are equal, so the shared string begins inside a character
    shared = "x" * 60
    docs = spark.createDataFrame([(1, "aé" + shared), (2, "bѩ" + shared + "ü")], "doc_id int, text string")
    rows = {r.doc_id: r for r in passage_dedup.without_repeated_passages(docs, as_text=True).collect()}
    assert (rows[1].kept, rows[2].kept, rows[2].n_removed) == ("aé" + shared, "bü", 61)


def test_any_corpus_fits_the_buckets_of_a_table():
    assert [passage_dedup.table_buckets(size, 200, 100_000) for size in (0, 10**10, 10**14)] == [200, 625, 100_000]


def test_suffix_order():
    rng = random.Random(3)
    text = bytes(rng.choice(b"ab\0") for _ in range(3000)) + b"a" * 200
    flat = np.frombuffer(text + bytes(16), np.uint8)
    start = np.arange(0, 3100)
    length = np.array([rng.randint(1, 60) for _ in start])
    order, number = passage_dedup.suffix_order(flat, start, length)
    strings = [text[start[i] : start[i] + length[i]] for i in order]
    assert strings == sorted(strings)
    assert [a == b for a, b in zip(strings, strings[1:])] == (np.diff(number) == 0).tolist()


def test_bpe_matches_the_tokenizers_library(spark, docs, none, texts, vocabulary):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(vocabulary)
    rng = random.Random(4)
    odd = ["it's 'S ''re 'll\n's", "<|endoftext|>a<|endoftext|><|endoftext|> b", "a  b \n\n c\t\td  ", " x  y²½", "\x1c\x85 \u3000"]
    odd += ["".join(rng.choice("abcst're  \n,.1é日😀<|>") for _ in range(rng.randint(0, 60))) for _ in range(500)]
    odd += ["".join(chr(rng.choice([rng.randrange(32, 0x3000), rng.randrange(0x1F300, 0x1F900)])) for _ in range(30)) for _ in range(200)]
    found = [ids.tolist() for ids in bpe.codec(vocabulary).encode([*odd, *texts])]
    assert found == [reference.encode(t or "", add_special_tokens=False).ids for t in [*odd, *texts]]

    for r in bpe.encoded_digests(docs, vocabulary).collect():
        ids = reference.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        decoded = reference.decode(ids, skip_special_tokens=False)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()
    assert bpe.encoded_digests(none, vocabulary).count() == 0


def test_packing(docs, none, texts, vocabulary):
    capacity = 64
    rows = packing.packed_documents(docs, vocabulary, capacity).collect()
    by_doc, by_window = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_window[r.sequence_id].append(r)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and len(r.ids) == r.length
    for i, ids in enumerate(bpe.codec(vocabulary).encode(texts)):
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        assert [t for p in pieces for t in p.ids] == [*ids.tolist(), 0]
        assert [p.start for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
    fills = []
    for pieces in by_window.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == np.cumsum([0, *(p.length for p in pieces)])[:-1].tolist()
        fills.append(sum(p.length for p in pieces))
    assert max(fills) <= capacity and sum(f < capacity for f in fills) <= docs.rdd.getNumPartitions()
    assert packing.packed_documents(none, vocabulary).count() == 0


def test_sum_of_squares_rule():
    rng = random.Random(6)
    rule, fills = packing.SumOfSquares(20), []
    for _ in range(2000):
        length = rng.randint(1, 20)
        levels = Counter(f for f in fills if f < 20)

        def total(fill):
            after = levels.copy()
            after[fill] -= 1 if fill else 0
            after[fill + length] += 1
            return sum(n * n for level, n in after.items() if 0 < level < 20)

        choices = {f: total(f) for f in {0, *levels} if f + length <= 20}
        window, fill = rule.place(length)
        assert choices[fill] == min(choices.values())
        fills += [0] * (window == len(fills))
        assert fills[window] == fill
        fills[window] += length


def test_shards_have_equal_counts_and_keep_copies_together(docs, none, texts):
    from pyspark.sql import functions as F

    rows = sharding.balanced_shards(docs.select("doc_id", "text"), F.coalesce("text", F.lit("")), shards=4).collect()
    shards = defaultdict(list)
    for r in rows:
        shards[r.shard].append(r.slot)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    assert set(shards) == set(range(4)) and max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in shards.values())
    places = defaultdict(set)
    for r in rows:
        places[r.text or ""].add(r.shard)
    # 42 documents have copies; the largest group alone is larger than a shard
    assert sum(len(p) > 1 for p in places.values()) <= 3
    assert sharding.balanced_shards(none.select("doc_id", "text"), F.col("text")).count() == 0


def test_shards_keep_the_columns_of_the_documents(spark):
    names = ["_link", "_row", "_doc", "_to", "_bucket", "count", "Shard", "a.b"]
    docs = spark.createDataFrame([tuple(i * 10 + c for c in range(len(names))) for i in range(9)], names)
    placed = sharding.balanced_shards(docs, docs["_link"] % 20, shards=2)
    assert placed.columns == [*(n for n in names if n != "Shard"), "shard", "slot"]
    assert sorted(r[:7] for r in placed.collect()) == [tuple(i * 10 + c for c in range(len(names)) if c != 6) for i in range(9)]


def test_move_quotas_respect_capacities():
    assert sharding.quotas({(0, 1): 5, (1, 0): 3}, [0, 0]) == {(0, 1): 3, (1, 0): 3}
    assert sharding.quotas({(0, 1): 5}, [0, 2]) == {(0, 1): 2}
    assert sharding.quotas({}, [0, 2]) == {}


def test_top_k(spark):
    rng = np.random.default_rng(1)
    vectors = [v.tolist() for v in rng.normal(size=(400, 7))]
    vectors[50:90] = [vectors[0]] * 40  # many ties
    bad = [None, [None] * 7, [float("nan")] * 7, [float("inf")] * 7]
    rows = spark.createDataFrame([*enumerate(vectors), *enumerate(bad, 1000)], "vec_id long, embedding array<float>").repartition(3)
    found = defaultdict(list)
    for r in top_k.top_k(rows, rows.where("vec_id % 20 = 0"), 5).collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    whole = np.floor(1024 * np.array(vectors, np.float32).astype(float)).astype(int)
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert sorted(found.pop(q)) == [(n, i, scores[i]) for n, i in enumerate(best, 1)]
    assert not found
    few = rows.where("vec_id < 3")
    assert top_k.top_k(few, few).count() == 6
    assert top_k.top_k(few.limit(0), few.limit(0)).count() == 0


def test_top_k_of_repeated_queries(spark):
    kind = "vec_id long, embedding array<float>"
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])], kind)
    queries = spark.createDataFrame([(9, [None, 1.0]), (9, [3.0, 0.0]), (9, [0.0, 2.0]), (9, [0.0, 2.0])], kind)
    found = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in top_k.top_k(rows, queries, 1).collect())
    assert found == [(9, 1, 1, 3 * 1024**2), (9, 1, 2, 2 * 1024**2)]


def test_languages_of_held_out_texts(spark, none):
    rng = random.Random(7)
    sounds = {"aa": ["ka", "to", "ri"], "bb": ["schl", "ung", "ach"], "cc": ["eau", "ment", "oi"]}
    text = {k: lambda s=s: " ".join("".join(rng.choice(s) for _ in range(3)) for _ in range(20)) for k, s in sounds.items()}
    train = spark.createDataFrame([(text[k](), k) for k in sounds for _ in range(20)] + [(None, "aa"), ("x", None)], "text string, lang string")
    prototypes = language_id.language_prototypes(train)
    assert list(prototypes) == ["aa", "bb", "cc"]
    test = [(text[k](), k, 1) for k in sounds for _ in range(30)] + [(None, "und", 1), ("", "und", 1), ("12 !?", "und", 1)]
    judged = language_id.identify_languages(spark.createDataFrame(test, "text string, lang string, score int"), prototypes).collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in judged) and len(judged) == len(test)
    assert language_id.language_prototypes(none) == {}
    assert language_id.identify_languages(none, prototypes).count() == 0
    assert {r.lang_pred for r in language_id.identify_languages(train, {}).collect()} == {"und"}


def test_profile_is_the_sum_of_bound_letters():
    of, run = language_id.letter_runs(["ab", "", "B"])
    first, second, third = language_id._letters()
    space, a, b = 0, 1, 2
    ab = first[space] * second[a] * third[b] + first[a] * second[b] * third[space]
    expected = [ab, 0 * ab, first[space] * second[b] * third[space]]
    assert np.array_equal(language_id.bundle(of, run, 3), np.array(expected))


def test_urls(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block")]
    cases = {
        "http://WWW.Example.org/es/1?x=/en": ("www.example.org", "/es/1", "example.org/es/", "block"),
        "https://a.org/porn": ("a.org", "/porn", "org/", "allow"),
        "https://a.net/porn": ("a.net", "/porn", None, "block"),
        "https://a.net/pornography": ("a.net", "/pornography", None, "allow"),
        "https://cheap.net/x?free=1": ("cheap.net", "/x", None, "block"),
        "https://cheap.net/cheap": ("cheap.net", "/cheap", None, "allow"),
        "http://notexample.com#a://b/de/": ("notexample.com", "", None, "allow"),
        "no scheme/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judged_urls(pages, rules).collect()}
    assert [rows[i] for i in range(len(cases))] == list(cases.values())
    assert url_filter.judged_urls(pages.limit(0), rules).count() == 0


def test_listed_url_terms():
    listed = url_filter.listed_terms()
    vocabulary = url_filter.Vocabulary(listed["strict"], listed["soft"], listed["harmless"])

    def blocked(url):
        strict, soft = vocabulary.count(url)
        return strict > 0 or soft >= url_filter.SOFT_LIMIT

    # made-up addresses, and well-known ones that only serve as text
    bad = ["pornhub.com", "casinos.net", "free-bets.example.com", "best.casinoroyal.example", "a.example/cheap-pills", "a.example/cheap/replicas"]
    good = ["essex.example", "a.example/pornography-law", "pornichet.example", "a.example/superbowl-xxxiv", "a.example/bet/bets/betting", "a.example/free"]
    good += ["xxxlutz.de", "groupe-casino.fr", "a.example/wiki/ford-escort", "a.example/tracking?free=1", "a.example/free/track/12"]
    assert [u for u in bad if not blocked(f"https://{u}")] == []
    assert [u for u in good if blocked(f"https://{u}")] == []


def test_terms_match_a_search_for_each():
    strict, soft, harmless = ["ab ba*", "c-a"], ["a*", "b bb", "cab"], ["abc*", "bab"]
    vocabulary = url_filter.Vocabulary(strict, soft, harmless)

    def places(terms, text):
        for term in terms:
            for word in term.split():
                ends = "" if word.endswith("*") else r"(?![a-z0-9])"
                yield from ((m.start(), term) for m in re.finditer(rf"(?<![a-z0-9])(?={re.escape(word.removesuffix('*'))}{ends})", text))

    rng = random.Random(5)
    for _ in range(2000):
        text = "".join(rng.choice("aabbc-/") for _ in range(rng.randint(0, 14)))
        spared = {begin for begin, _ in places(harmless, text)}
        expected = tuple(len({term for begin, term in places(terms, text) if begin not in spared}) for terms in (strict, soft))
        assert vocabulary.count(text) == expected, text


def test_cross_entropy_difference(spark, texts):
    rng = random.Random(8)
    noise = ["".join(rng.choice("#$%&XYZ ") for _ in range(200)) for _ in range(30)]
    rows = [(i, t, True if i % 2 else None) for i, t in enumerate(texts)] + [(1000 + i, t, False) for i, t in enumerate(noise)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, is_target boolean").repartition(3, "doc_id")
    scores = {r.doc_id: r for r in lm_scoring.cross_entropy_difference(docs).collect()}
    assert len(scores) == len(rows)
    assert max(scores[i].score for i, t in enumerate(texts[:60])) < min(scores[1000 + i].score for i in range(30))

    # the same by dictionaries, for one document
    def grams(text):
        words = ["", *lm_scoring.WORD.findall(text or ""), ""]
        return [*zip(words, words[1:])]

    vocabulary = {w for _, t, _ in rows for _, w in grams(t)}
    for one in (3, 4):
        for target_only, name in ((True, "target_loss"), (False, "background_loss")):
            pairs, context, words = Counter(), Counter(), Counter()
            for i, t, is_target in rows:
                if i != one and (is_target or not target_only):
                    pairs.update(grams(t))
                    context.update(c for c, _ in grams(t))
                    words.update(w for _, w in grams(t))
            own = grams(texts[one])
            alone = {w: (words[w] + 0.1) / (words.total() + 0.1 * len(vocabulary)) for _, w in own}
            share = [(pairs[c, w] + 5 * alone[w]) / (context[c] + 5) for c, w in own]
            assert scores[one].n_tokens == len(own)
            assert scores[one][name] == pytest.approx(-np.log(share).mean())
    assert lm_scoring.cross_entropy_difference(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [8_000_000, 500])
def test_models_tell_rare_scripts_apart(spark, size):
    rng = random.Random(9)
    common = "".join(map(chr, [*range(0x21, 0x7F), *range(0xC0, 0x100)]))  # more than a hundred frequent characters
    rows = [(i, common * 20, False) for i in range(20)]
    for kind, letters in enumerate(("天地玄黄宇宙洪荒", "日月盈昃辰宿列张")):
        rows += [(100 * (kind + 1) + i, "".join(rng.choice(letters) for _ in range(40)), kind == 0 and i < 10) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, is_target boolean").repartition(3, "doc_id")
    scores = {r.doc_id: r.score for r in lm_scoring.cross_entropy_difference(docs, size).collect()}
    assert len(scores) == len(rows)
    assert max(scores[100 + i] for i in range(20)) < min(scores[200 + i] for i in range(20))


def test_codec_takes_little_memory():
    """Every worker process has a codec of its own."""
    import tracemalloc

    tracemalloc.start()
    try:
        codec = bpe.Codec(bpe.default_vocabulary())
        assert codec.bytes_of and tracemalloc.get_traced_memory()[0] < 70_000_000
    finally:
        tracemalloc.stop()
