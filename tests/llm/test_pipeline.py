"""The corpus pipeline, stage by stage, on a few made-up documents."""

import os

import pytest

import corpus_pipeline

WORDS = "the king and the queen walked with their dog to the old house on the hill".split()


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_stages_keep_clean_documents(spark):
    def text(seed):
        return "\n".join(" ".join(f"{w}{(seed * 31 + i) % 97}x" if i % 3 else w for i, w in enumerate(WORDS * 4, line))
                         for line in (100 * seed, 100 * seed + 50))

    texts = {i: text(i) for i in range(8)} | {8: text(0), 9: text(1).replace("\n", " "), 10: text(1).replace("\n", "  "),
                                              11: None, 12: "...", 13: "Write to ann@example.org please"}
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").persist()
        kept[name] = {r.doc_id: r for r in docs.collect()}
        if name != "best-fit packing":
            assert docs.columns == corpus_pipeline.COLUMNS
    assert set(kept["language ID"]) == set(texts) - {11, 12}
    assert set(kept["line dedup"]) == set(texts) - {8, 11, 12}
    assert {*range(8), 13} - set(kept["SimHash near-dedup"]) == set()
    assert 10 not in kept["SimHash near-dedup"]
    assert kept["personal data"][13].text == "Write to [EMAIL] please"
    assert set(kept["best-fit packing"]) == set(kept["personal data"])


def test_documents_without_any_label_stay(spark):
    docs = spark.createDataFrame([(1, "some text", None, "web", 9), (2, "...", None, "web", 3), (3, None, None, "web", 0)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    assert [tuple(r) for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()] == [(1, "some text", None, "web", 9)]
