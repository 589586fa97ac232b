"""The jobs' digests, checksums and other columns against plain Python, on rows made up for the tests."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import xxhash

from lastro.llm import jobs

SHARED = "a passage of more than fifty bytes that several texts repeat word for word, "
TEXTS = [
    *(f"the river runs past mill number {i} and the old bridge" for i in range(12)),
    *(f"der Fluss läuft an der Mühle {i} vorbei und über die Brücke" for i in range(12)),
    *[SHARED + "first", "é " + SHARED + "second", SHARED * 2, "Same Text", "Same Text", "same text"],
    *[None, "", None, " \t\n", "123 456", "日本語 テキスト"],
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("jobs"))
    rows = [(i * 7, t, ("en" if i < 12 else "de") if i < 24 else None, "x") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, shard string").repartition(3).write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def texts():
    return {i * 7: (t or "") for i, t in enumerate(TEXTS)}


def hexed(data: str | bytes) -> str:
    return sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_exact_deduplication(spark, folder, texts):
    size, last = Counter(texts.values()), {t: i for i, t in texts.items()}
    expected = [(i, last[t], size[t], last[t] == i, hexed(t)) for i, t in texts.items()]
    assert sorted(map(tuple, jobs.deduplicate_exactly(spark, folder).collect())) == expected


def test_sharding(spark, folder, texts):
    placed = jobs.shard_documents(spark, folder)
    assert placed.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    rows = placed.collect()
    expected = [(i, len(t.encode()) + 1, zlib.crc32(t.encode()), "rows") for i, t in texts.items()]
    assert sorted(r[:4] for r in rows) == expected
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(8)) and {len(s) for s in slots.values()} <= {len(texts) // 8, len(texts) // 8 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_near_duplicates(spark, folder, texts):
    prints = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[i] = sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))
    component = {i: i for i in prints}
    for _ in prints:
        component = {i: min(component[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    rows = jobs.group_near_duplicates(spark, folder).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, rows)) == [(i, f"{p:016x}", component[i]) for i, p in prints.items()]


def test_repeated_passages(spark, folder, texts):
    seen, expected = set(), []
    for i, text in texts.items():
        data = text.encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        cut = {k + d for k, s in enumerate(strings) if s in seen for d in range(50)}
        seen.update(strings)
        kept = bytes(b for k, b in enumerate(data) if k not in cut)
        expected.append((i, len(data), len(cut), sum(k - 1 not in cut for k in cut), hexed(kept)))
    assert any(e[2] for e in expected)
    assert sorted(map(tuple, jobs.cut_repeated_passages(spark, folder).collect())) == expected


def test_languages(spark, folder, texts):
    rows = {r.doc_id: r for r in jobs.identify_languages(spark, folder).collect()}
    assert sorted(rows) == list(texts)
    for i, text in texts.items():
        assert rows[i].held_out == (zlib.crc32(str(i).encode()) % 3 == 1)
        assert 0 <= rows[i].score <= 1
        assert (rows[i].lang_pred == "und") == (not any(c.isalpha() for c in text))
    assert [rows[i * 7].lang_pred for i in range(24)] == ["en"] * 12 + ["de"] * 12


def test_token_ids(spark, folder, texts):
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    model = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = []
    for i, text in texts.items():
        ids = model.encode(text, add_special_tokens=False).ids
        expected.append((i, len(ids), hexed(",".join(map(str, ids))), hexed(model.decode(ids, skip_special_tokens=False))))
    rows = jobs.encode_and_decode(spark, folder).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256").collect()
    assert sorted(map(tuple, rows)) == expected
