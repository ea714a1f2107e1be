"""Duplicates, vectors, archives and quotes, on small rows made up for the tests."""

import hashlib
import io

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from modwarden.llm import exact, graph, quotes, simhash, vectors, warc


def components(n, linked):
    """Smallest reachable position, by brute force."""
    root = list(range(n))
    for _ in range(n):
        after = [min([root[i], *(root[j] for j in range(n) if linked(i, j))]) for i in range(n)]
        if after == root:
            return root
        root = after


def test_connected_components_of_paths_and_stars(spark):
    rng = np.random.default_rng(1)
    edges = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 260)] + [(5, 5), (None, 3)]
    edges += [(int(a), int(b)) for a, b in rng.integers(300, 360, (40, 2))]
    found = {r.node: r.root for r in graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    near = {(a, b) for a, b in edges if a is not None} | {(b, a) for a, b in edges if a is not None}
    expected = components(360, lambda i, j: (i, j) in near)
    assert found == {n: expected[n] for n in {x for a, b in edges if a != b and a is not None for x in (a, b)}}
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    words = [f"W{i}" for i in range(500)]
    texts = [None, "", " ", "One", "one", "É two three\x0bfour"]
    for _ in range(15):
        base = list(rng.choice(words, 400))
        for _ in range(4):
            texts.append(" ".join(base))
            base[int(rng.integers(len(base)))] = "changed"
    prints = [plain_simhash(t) for t in texts]
    expected = components(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 3)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("bits", F.lit("clash"))
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [found[i].bits & (2**64 - 1) for i in range(len(texts))] == prints
    assert [found[i].component_id for i in range(len(texts))] == expected
    assert len(set(expected)) < len(texts) - 20
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_crowded_cells_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_BLOCK", 8)
    rng = np.random.default_rng(3)
    bits = [int(x) for x in rng.integers(-2**62, 2**62, 30)]
    bits += [bits[0] ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 60, (150, 2))]
    bits = sorted(set(bits))
    cells = simhash._grid(spark.createDataFrame([(b,) for b in bits], "bits long"), 3)
    links = cells.repartition("cell").sortWithinPartitions("cell").mapInArrow(simhash._link_cells(3), "a long, b long")
    found = {r.node: r.root for r in graph.connected_components(links).collect()}
    expected = components(len(bits), lambda i, j: ((bits[i] ^ bits[j]) & (2**64 - 1)).bit_count() <= 3)
    assert [found.get(b, b) for b in bits] == [bits[e] for e in expected]


def test_exact_duplicates_keep_the_largest_id(spark):
    texts = ["same", "Same", "same", None, "", "x" * 100_000, "x" * 100_000, "é", "é", "same"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("key", F.lit("clash"))
    for bucket_keys in (2, 100_000):
        for r in exact.exact_duplicates(docs, bucket_keys).collect():
            group = [i for i, t in enumerate(texts) if (t or "") == (texts[r.doc_id] or "")]
            assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), r.doc_id == max(group))
            assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    assert exact.exact_duplicates(docs.limit(0)).count() == 0


def test_directory_doubles_until_buckets_fit():
    keys = {0: 10, 1: 10, 2: 1, 7: 3}
    assert exact.build_directory(keys, bucket_keys=100, slot_bits=3) == [0] * 8
    assert exact.build_directory(keys, bucket_keys=12, slot_bits=3) == [0, 1, 2, 2, 4, 4, 4, 4]


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 16))
    rows = [c + 0.05 * rng.standard_normal(16) for c in centres for _ in range(5)]
    rows += [rows[0]] * 3 + [3 * rows[7]] + [rng.standard_normal(16) for _ in range(100)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [], [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v if v is None or isinstance(v, list) else v.tolist())
                                   for i, v in enumerate(rows + odd)], "vec_id long, embedding array<double>")
    units = np.stack(rows) / np.linalg.norm(np.stack(rows), axis=1, keepdims=True)
    near = units @ units.T >= 0.95
    expected = components(len(rows), lambda i, j: near[i, j])
    found = {r.vec_id: r for r in vectors.similar_vectors(table).collect()}
    assert [found[i].component_id for i in range(len(rows))] == expected
    assert [found[i].n_links for i in range(len(rows))] == (near.sum(axis=1) - 1).tolist()
    assert all((found[i].n_links, found[i].component_id) == (0, i) for i in range(len(rows), len(rows) + len(odd)))
    assert vectors.similar_vectors(table.limit(0)).count() == 0


def test_links_of_a_group_larger_than_a_shard(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_ROWS", 100)
    rng = np.random.default_rng(5)
    rows = np.concatenate([rng.standard_normal(16) + 0.08 * rng.standard_normal((900, 16)), rng.standard_normal((300, 16))])
    units = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    expected = (units @ units.T >= 0.95).sum(axis=1) - 1
    assert np.median(expected[:900]) > 700
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in vectors.similar_vectors(table).collect()}
    assert sum(found.values()) >= 0.99 * expected.sum()
    assert all(found[i] <= n for i, n in enumerate(expected))


def test_archives_give_pages_back(spark, scratch):
    pages = [(0, "http://a.example/\n1", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b.example", None), (3, "u", ""),
             (4, "u", "x\r\n\r\ny" * 30_000), (5, "u", "<p>é</p>")]  # made-up pages
    warc.register(spark)
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("sha1", F.lit("clash"))
    warc.page_records(table).write.format("warc").mode("append").save(f"{scratch}/w")
    found = {r.record_id: r for r in spark.read.format("warc").load(f"{scratch}/w").collect()}
    for i, _, html in pages:
        r, payload = found[f"urn:page:{i}"], (html or "").encode()
        first = min(j for j, _, h in pages if (h or "") == (html or ""))
        assert r.payload_bytes == len(payload) and r.payload_digest == warc.payload_digest(payload)
        assert (r.record_type, r.refers_to) == (("response", None) if first == i else ("revisit", f"urn:page:{first}"))
        assert r.payload == (payload if first == i else None)
    revisits = spark.read.format("warc").load(f"{scratch}/w").where("record_type = 'revisit' AND target_uri IS NOT NULL")
    assert sorted(r.record_id for r in revisits.collect()) == ["urn:page:3", "urn:page:5"]


def test_no_pages_and_no_overwriting(spark, scratch):
    warc.register(spark)
    pages = spark.createDataFrame([(1, None, "x")], "page_id long, url string, html string")
    warc.page_records(pages.limit(0)).write.format("warc").mode("append").save(f"{scratch}/none")
    assert spark.read.format("warc").load(f"{scratch}/none").count() == 0
    with pytest.raises(Exception, match="never replaced"):
        warc.page_records(pages).write.format("warc").mode("overwrite").save(f"{scratch}/none")


def test_plain_and_unmeasured_archives_are_read():
    import gzip

    one = (b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n")
    for data in (one % 1 + one % 2, gzip.compress(one % 1) + gzip.compress(one % 2)):
        rows = list(warc.records(io.BytesIO(data), len(data), lambda r: r["record_id"] == "urn:x:2", True))
        assert [(r["record_id"], r["payload"]) for r in rows] == [("urn:x:2", b"hello")]


def test_conversations_follow_nested_quotes(spark):
    messages = [  # made-up mail
        (1, "user", "How do I bake bread?"),
        (2, "assistant", "On Monday Ann wrote:\n> How do I\n> bake bread?\n\nWith flour."),
        (3, "user", ">> How do I bake bread?\n> With  FLOUR.\nWhich flour?"),
        (4, "user", "Unrelated"), (5, None, "> Unrelated\nIndeed"), (6, "user", None), (7, "user", ""),
        (8, "user", "> never said\nalone")]
    table = spark.createDataFrame(messages, "message_id long, role string, text string").withColumn("id", F.lit("clash"))
    found = {r.conversation_id: r for r in quotes.conversations(table).collect()}
    assert [(m.id, m.answers, m.depth, m.content) for m in found[1].messages] == [
        (1, None, 0, "How do I bake bread?"), (2, 1, 1, "With flour."), (3, 2, 2, "Which flour?")]
    assert [m.role for m in found[4].messages] == ["user", "user"]
    assert found[8].chat == "<|user|>\nalone<|end|>\n"
    assert sorted(found) == [1, 4, 7, 8]
    assert quotes.conversations(table.limit(0)).count() == 0


def test_long_conversation_comes_in_parts(spark, monkeypatch):
    monkeypatch.setattr(quotes, "MESSAGES_PER_PART", 10)
    messages = [(i, "user", f"> say {i - 1}\nsay {i}") for i in range(35)]
    parts = sorted(quotes.conversations(spark.createDataFrame(messages, "message_id long, role string, text string")).collect(),
                   key=lambda r: r.part)
    assert [len(r.messages) for r in parts] == [10, 10, 10, 5]
    assert [m.content for r in parts for m in r.messages] == [f"say {i}" for i in range(35)]
