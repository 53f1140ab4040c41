"""Text operators against brute force on small documents made up for the tests:
copies, near copies, shared passages, secrets, null and empty texts, repeated ids."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from inkshard.llm import (
    byte_bpe, language_id, near_duplicates, pretokens, quality_rules, repeated_bytes, repeated_passages, secret_scan,
    sequence_packing,
)

WORD = re.compile("[^\x20\x09-\x0d]+")
SCHEMA = "doc_id long, text string, lang string, n_removed string"


def texts() -> list[str | None]:
    rnd = random.Random(7)
    prose = lambda n: " ".join("".join(rnd.choices("abcdeéß", k=rnd.randint(2, 8))) for _ in range(n))
    long, shared = prose(3000), prose(90)
    words = prose(300).split()
    near = [" ".join(w if rnd.random() > 0.01 else prose(1) for w in words) for _ in range(12)]
    secret = "key AKIA" + "Q7" * 9 + ' password = "hunter22x" token: ab ' + "0af3" * 8  # made-up credentials
    return [None, "", " \n\t ", "one", "One two", long, long, long[:5000] + prose(40), *near, *near[:3],
            prose(60) + shared + prose(70), shared + " " + prose(30), prose(5) + "\n" + shared, "a" * 3000, "日本 語 ²!" * 90,
            secret, prose(200) + secret + "é" + secret, "x | y\n" * 40]


@pytest.fixture(scope="module")
def rows():
    out = [(i if i % 9 else 3, t, ("en", None, "fr")[i % 3], "kept") for i, t in enumerate(texts())]
    return out + [(None, "a row without an id", None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def same(found, expected):
    assert sorted(map(tuple, found), key=repr) == sorted(map(tuple, expected), key=repr)


def groups_by_force(rows):
    """(doc_id, set size, smallest id of the group) of each row, and the number of groups."""
    sets = []
    for _, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    return [(r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group)], len(set(group))


def test_near_duplicates(spark, docs, rows):
    found = near_duplicates.near_duplicate_groups(spark, docs).collect()
    expected, groups = groups_by_force(rows)
    same([(r.doc_id, r.n_shingles, r.component_id) for r in found], expected)
    assert sum(r.first_of_group for r in found) == groups
    assert "n_removed" in found[0]


def test_long_words_that_differ_stay_apart(spark):
    """Two words made up to look alike to hashes that count modulo a power of two: a
    sequence without a third repeat, and the same with its letters swapped."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    other = word.translate(str.maketrans("ab", "ba"))
    texts = [" ".join([w] * 20 + [str(i) for i in range(5)]) for w in (word, other)] + [word, other]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    groups = near_duplicates.near_duplicate_groups(spark, docs).collect()
    assert sorted(r.component_id for r in groups) == [0, 1, 2, 3]
    assert {r.n_removed for r in repeated_passages.remove_repeated_passages(spark, docs).collect()} == {0}
    ranks = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    decoded = byte_bpe.decode(spark, byte_bpe.encode(spark, docs, ranks), ranks).collect()
    assert {r.doc_id: r.text_bytes.decode() for r in decoded} == dict(enumerate(texts))


def test_near_duplicates_among_edited_copies(spark):
    """Copies edited at one to nine places, and texts around a common passage: most
    share blocks, and similar and dissimilar pairs lie on both sides of the bound."""
    rnd = random.Random(11)
    prose = lambda n: ["".join(rnd.choices("abcde", k=6)) for _ in range(n)]
    rows = []
    for length in (40, 100, 260):
        base = prose(length)
        for _ in range(70):
            at = set(rnd.sample(range(length), rnd.randint(1, 9) * length // 100 + 1))
            rows.append((len(rows), " ".join(prose(1)[0] if i in at else w for i, w in enumerate(base))))
        rows += [(len(rows) + i, " ".join(base + prose(rnd.randint(length // 20, length // 3)))) for i in range(70)]
    found = near_duplicates.near_duplicate_groups(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected, groups = groups_by_force(rows)
    assert 30 < groups < len(rows) - 30
    same([(r.doc_id, r.n_shingles, r.component_id) for r in found], expected)


def test_sets_meet_once_however_many_blocks_they_share(spark, monkeypatch):
    """Copies that are too different from each other share hundreds of blocks."""
    rnd, stored, store = random.Random(13), {}, near_duplicates.Workspace.store

    def counted(work, name, df, **options):
        table = store(work, name, df, **options)
        stored[name] = table.count()
        return table

    prose = lambda n: ["".join(rnd.choices("abcde", k=6)) for _ in range(n)]
    base, rows = prose(390), []
    for edits in [5] * 40 + [11] * 20:
        at = set(rnd.sample(range(390), edits))
        rows.append((len(rows), " ".join(prose(1)[0] if i in at else w for i, w in enumerate(base))))
    monkeypatch.setattr(near_duplicates.Workspace, "store", counted)
    found = near_duplicates.near_duplicate_groups(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    same([(r.doc_id, r.n_shingles, r.component_id) for r in found], groups_by_force(rows)[0])
    assert 0 < stored["placed"] <= len(rows) ** 2 / 2


def test_sketches_tell_large_sets_apart():
    """Sets of thousands of shingles that are far from similar differ in too many bits to
    be compared, whatever their sketches' widths."""
    rnd = np.random.default_rng(5)
    for n, m in ((3000, 3000), (4000, 4500)):
        common = rnd.integers(1, 1 << 63, 7 * n // 10, np.uint64)
        x, y = (near_duplicates.parity_sketch(np.r_[common, rnd.integers(1, 1 << 63, k - len(common), np.uint64)]) for k in (n, m))
        narrow, wide = sorted((x, y), key=len)
        while len(wide) > len(narrow):
            wide = wide[:len(wide) // 2] ^ wide[len(wide) // 2:]
        differing = int(np.bitwise_count((narrow ^ wide).view(np.uint64)).sum())
        assert n + m < 9 * differing <= 9 * (n + m - 2 * len(common))


def test_blocks_that_no_other_set_has_are_not_counted_as_shared(spark):
    """Only sets with common text are told of shared blocks, however many others there are."""
    prose = lambda i: " ".join(f"w{i}x{k}" for k in range(60))
    texts = [prose(i) for i in range(300)] + [prose(0) + " end"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    chunks = near_duplicates.pack(rows).selectExpr("*", f"sequence(0L, {len(texts) - 1}L) parts")
    (part,) = (r.part for r in near_duplicates.shared_blocks(chunks, 1).collect())
    digests, times = near_duplicates.unpack_columns(part, np.uint64, np.uint32)
    own = {int(d) for s in near_duplicates.shingle_sets(pa.RecordBatch.from_pydict({"text": [texts[0]]}))
                                    for ds, _, _ in near_duplicates.block_digests(s) for d in ds}
    assert 0 < len(digests) and set(map(int, digests)) <= own and set(times) == {2}


def test_repeated_bytes(spark, docs, rows):
    length, data = 400, [(r[0], (r[1] or "").encode()) for r in rows]
    times = Counter(t[i:i + length] for _, t in data for i in range(len(t) - length + 1))
    expected = []
    for key, t in data:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if times[t[i:i + length]] > 1:
                gone[i:i + length] = True
        runs = int((gone[:-1] & ~np.r_[False, gone[:-1]][:len(t)]).sum())
        expected.append((key, len(t), int(gone.sum()), runs, bytes(b for b, g in zip(t, gone) if not g)))
    found = repeated_bytes.remove_repeated_bytes(spark, docs).collect()
    same([(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in found], expected)


def test_repeated_passages(spark, docs, rows):
    rows = [r for r in rows if r[0] != 3]  # the order of rows with one id is the operator's own
    seen, expected = set(), []
    for key, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        expected.append((key, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g)))
    found = repeated_passages.remove_repeated_passages(spark, docs.where("doc_id is null or doc_id <> 3")).collect()
    same([(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found], expected)


def test_byte_bpe_round_trip(spark, docs, rows):
    ranks = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoder = pretokens.encoding(ranks)
    found = byte_bpe.decode(spark, byte_bpe.encode(spark, docs, ranks), ranks).collect()
    expected = [(r[0], np.array(encoder.encode_ordinary(r[1] or ""), "<u4").tobytes(), (r[1] or "").encode()) for r in rows]
    same([(r.doc_id, bytes(r.token_ids), bytes(r.text_bytes)) for r in found], expected)


def test_split_follows_the_pattern():
    import regex

    rnd, classes = random.Random(3), pretokens.character_classes()
    parts = ["'", "s", "re", " ", "  ", "\n", "é", "1", "²", "!", "ll", "\xa0", "漢", "\x1c", "😀"]
    for _ in range(400):
        lines = ["".join(rnd.choices(parts, k=rnd.randint(0, 12))) for _ in range(3)]
        data = [t.encode() for t in lines]
        offsets = np.r_[0, np.cumsum([len(t) for t in data])]
        expected = [o + len(t[:m.start()].encode()) for o, t in zip(offsets, lines) for m in regex.finditer(pretokens.PATTERN, t)]
        assert pretokens.split(np.frombuffer(b"".join(data), np.uint8), offsets, classes).tolist() == expected


def test_packing(spark, docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    special = spark.createDataFrame([(99, "ends <|endoftext|> here", None, None)], SCHEMA)
    found = sequence_packing.pack_documents(spark, docs.union(special), path, length=128).collect()
    expected = []
    for key, text, *_ in [*rows, (99, "ends <|endoftext|> here")]:
        ids = np.array(Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected += [(key, i, ids[i:i + 128].tobytes(), len(ids)) for i in range(0, len(ids), 128)]
    same([(r.doc_id, r.start, bytes(r.token_ids), r.doc_tokens) for r in found], expected)
    filled = Counter()
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 128 and sum(filled.values()) > 0.9 * 128 * len(filled)


def test_secrets(spark, docs, rows):
    spans = lambda t: sorted(
        [(m.start(), m.end(), "assign") for m in re.finditer(secret_scan.BASE_RULES[0].pattern, t, re.A) if len(m[2]) >= 6]
        + [(m.start(), m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", t) if len(m[0]) >= 20]
        + [(m.start(), m.end(), "hex") for m in re.finditer("[0-9a-f]+", t) if len(m[0]) >= 24])
    found = secret_scan.find_secrets(spark, docs)
    same([(r.doc_id, [(s.start, s.end, s.kind) for s in r.spans]) for r in found.collect()], [(r[0], spans(r[1] or "")) for r in rows])
    clean = found.select(secret_scan.redact(found["text"], found["spans"]).alias("t")).where("t like '%SECRET%'").collect()
    assert clean and not any("hunter22x" in r.t or "AKIA" in r.t for r in clean)


def test_quality_rules(spark, docs, rows):
    rnd = random.Random(4)  # prose made up for the test, with stop words and without
    more = [(500 + i, " ".join(rnd.choices([*stop, *("".join(rnd.choices("abcdefg", k=6)) for _ in range(400))], k=120)), None, None)
            for i, stop in enumerate((["the", "Und"] * 60, []))]
    docs, rows, expected = docs.union(spark.createDataFrame(more, SCHEMA)), [*rows, *more], []
    for key, text, *_ in rows:
        words, covered, seen, again = WORD.findall(text or ""), set(), set(), 0
        times = Counter(zip(words, words[1:], words[2:]))
        for i in range(len(words) - 2):
            if times[tuple(words[i:i + 3])] > 1:
                covered |= {i, i + 1, i + 2}
        for line in (text or "").split("\n"):
            again += line in seen and bool(WORD.search(line))
            seen.add(line)
        failed = len(words) < 50 or 2 * len(covered) > len(words)
        symbols, lines = sum(c in "#*$%&|<>" for c in text or ""), [line for line in (text or "").split("\n") if WORD.search(line)]
        kept = (not failed and 2 <= sum(map(len, words)) / len(words) <= 16 and symbols <= 0.1 * len(words) and again <= len(lines) / 2
                and sum(w.lower() in quality_rules.STOP_WORDS for w in words) >= 0.02 * len(words))
        expected.append((key, len(words), sum(map(len, words)), symbols, again, len(covered), failed, kept))
    assert {row[-1] for row in expected} == {True, False}
    found = quality_rules.apply_rules(docs.selectExpr("*", "'own' AS failed", "1 AS measured")).selectExpr(
        "doc_id", "measured.words.n_words", "measured.words.word_chars", "measured.n_symbols", "measured.lines.n_dup_lines",
        "measured.words.n_repeat_words", "base_failed", "not base_failed and size(failed) = 0").collect()
    same(found, expected)


def test_languages_held_out(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labelled = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    found = language_id.document_languages(spark, root).join(labelled, "doc_id").where("held_out and lang is not null").collect()
    assert len(found) > 200 and np.mean([r.lang == r.lang_pred for r in found]) > 0.95
    assert all(0 <= r.score <= 1 for r in found)


def test_only_known_languages_stay(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    known = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    # Sentences made up for the test; the labelled documents are English, German, French and Spanish.
    clean = ["This morning we went to the market and bought fresh vegetables.", "Thanks a lot for your help!",
             "Heute Morgen gingen wir auf den Markt und kauften frisches Gemüse.", "Esta mañana fuimos al mercado.",
             "The Russian word for a sight of the town is достопримечательность, and it is a long one to learn."]
    foreign = ["Сегодня утром мы пошли на рынок и купили свежие овощи для супа.", "今天早上我们去市场买了新鲜的蔬菜来做汤。" * 5,
               "Dzisiaj rano poszliśmy na rynek i kupiliśmy świeże warzywa na zupę."]
    more = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(clean + foreign)], known.schema)
    kept = {r.doc_id for r in corpus_pipeline.known_languages(spark, known.unionByName(more), root).select("doc_id").collect()}
    assert {i for i in kept if i < 0} == {-1 - i for i in range(len(clean))}
    labelled = [r.doc_id for r in known.where("lang is not null and text rlike '[a-z]'").collect()]
    assert len(kept & set(labelled)) >= 0.99 * len(labelled)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicate_groups(spark, empty).count() == 0
    assert repeated_passages.remove_repeated_passages(spark, empty).count() == 0
    assert secret_scan.find_secrets(spark, empty).count() == 0
    assert repeated_bytes.remove_repeated_bytes(spark, empty).count() == 0
    assert quality_rules.apply_rules(empty).count() == 0
    ranks = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    assert byte_bpe.decode(spark, byte_bpe.encode(spark, empty, ranks), ranks).count() == 0
    assert sequence_packing.pack_documents(spark, empty, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
    model = language_id.learn(spark, empty.select("text", "lang"), ["a", "b"])
    texts = spark.createDataFrame([(1, "words", None, None)], SCHEMA)
    assert language_id.identify(spark, texts, model).first().lang_pred == language_id.UNKNOWN


def test_languages_are_learned_from_every_labelled_text(spark):
    """Among very many texts in one language, the only one in another counts as well."""
    many = spark.range(100_000).selectExpr("concat('ab ', id) text", "'en' lang")
    few = spark.createDataFrame([(f"{c}{c} {c}", c) for c in "cdefghij"], "text string, lang string")
    languages, _, _, chances = language_id.learn(spark, many.unionByName(few), list("abcdefghij"))
    assert languages == sorted([*"cdefghij", "en"])
    assert chances.shape == (11, 9)


def test_contractions_have_letters(spark):
    docs = spark.createDataFrame([("it's the dog's", "en"), ("'s", None), ("l' d'", None), ("' 1 !", None)], "text string, lang string")
    pieces = ["s", "t", " it", " the", " dog", "l", "d", " d"]
    found = language_id.identify(spark, docs, language_id.learn(spark, docs, pieces)).collect()
    assert [r.lang_pred for r in found] == ["en", "en", "en", language_id.UNKNOWN]


def test_words_are_scored_over_all_segmentations():
    pieces = sorted(["a", "b", "ab", "ba", "aba", " a", " ab", "bb"])
    keys, longest = language_id.fingerprints(pieces)
    chances = np.random.default_rng(2).random((len(pieces) + 1, 3)) / 5
    number = {int(language_id.fingerprints([p])[0][0]): p for p in pieces}
    chance = {number[int(key)]: chances[i] for i, key in enumerate(keys)}

    def total(word):
        """Sum over every way to cut the word; a character that is no piece has a chance of its own."""
        if not word:
            return np.ones(3)
        cuts = [chance[word[:k]] * total(word[k:]) for k in range(1, len(word) + 1) if word[:k] in chance]
        return sum(cuts, np.zeros(3)) + (chances[-1] * total(word[1:]) if word[0] not in chance else 0)

    words = ["a", " abab", "abba", "bababab", "xab", " x", "axb", "c"]
    assert np.allclose(language_id.word_scores(words, keys, longest, chances), np.log([total(w) for w in words]))
