"""The stages of the corpus pipeline on documents made up for the test."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string"


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(9)
    vocabulary = {lang: ["".join(rnd.choices(letters, k=rnd.randint(3, 8))) for _ in range(300)] for lang, letters in (("en", "abcdefgh"), ("de", "opqrstuv"))}
    prose = lambda lang, n: " ".join(rnd.choices(vocabulary[lang], k=n))
    texts = [(prose(lang, rnd.randint(60, 200)), lang) for _ in range(40) for lang in vocabulary]
    shared = prose("en", 120)
    texts += [(texts[0][0], "en"), (texts[0][0] + " end", None), (prose("en", 300) + shared, "en"), (shared + "é" + prose("en", 300), "en")]
    # Made-up credentials.
    texts += [(prose("de", 80) + ' password = "hunter22x" ' + prose("de", 80), "de"), (None, "en"), ("", None), ("123 !", None)]
    return [(i, text, lang, f"s{i % 3}", None if text is None else len(text), "kept") for i, (text, lang) in enumerate(texts)]


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_each_stage(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    before = by_id(docs)
    distinct = corpus_pipeline.distinct_documents(spark, docs, "")
    assert distinct.columns == docs.columns and by_id(distinct) == {i: r for i, r in before.items() if i not in (80, 81)}
    without = by_id(corpus_pipeline.without_repeats(spark, distinct, ""))
    changed = {i for i, r in without.items() if r.text != before[i].text}
    assert changed == {82, 83} and set(without) == set(before) - {80, 81}
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in without.values())
    assert all(0 < len(before[i].text) - len(without[i].text) < 1200 for i in changed)
    clean = by_id(corpus_pipeline.without_secrets(spark, docs, ""))
    assert {i for i, r in clean.items() if r != before[i]} == {84} and "hunter22x" not in clean[84].text


def test_passages_of_some_fifty_words_are_cut(spark):
    """Texts made up for the test: two share 51 words, two others only a short phrase."""
    rnd = random.Random(5)
    prose = lambda n: " ".join("".join(rnd.choices("abcdefgh", k=rnd.randint(3, 7))) for _ in range(n))
    passage, phrase = prose(51), prose(12)
    texts = [f"{prose(150)}{i} {shared} {i}{prose(150)}" for i, shared in enumerate((passage, passage, phrase, phrase))]
    assert len(passage) < 400
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(corpus_pipeline.without_repeats(spark, docs, ""))
    assert [found[i].text for i in (0, 1)] == [t.replace(f" {passage} ", "") for t in texts[:2]]
    assert [found[i].text for i in (2, 3)] == texts[2:]


def test_whole_run(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    tokenizer, texts, filled = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), {}, Counter()
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        texts.setdefault(p.doc_id, []).extend(np.frombuffer(p.token_ids, "<u4").tolist())
        filled[p.sequence_id] += p.length
    assert set(texts) == set(range(85)) - {80, 81} and max(filled.values()) <= 1024
    for i, ids in texts.items():
        assert ids[-1] == 0 and (i in (82, 83, 84) or tokenizer.decode(ids[:-1]) == rows[i][1])


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
