"""Language identification with piece unigrams over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary. A
word can be cut into pieces in many ways; a forward algorithm sums the probability
of all of them, so no single tokenisation decides. Words are scored once per batch
and a text is scored by all its words.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from inkshard.llm import hashing, pretokens
from inkshard.llm.byte_bpe import pieces_of
from inkshard.llm.corpus import extend, extended
from inkshard.session import read_table

UNKNOWN = "und"
LONGEST_WORD = 32
WORDS_AT_ONCE = 1 << 14
SMOOTHING = 0.5
SHORT_BITS = 20
# In log probability a character: what an unknown word costs at most, the room that a text
# of one character gets, as short texts vary more, and the room below the labelled texts.
WORST_FIT = -5.0
SHORT_TEXT = 3.0
ROOM = 0.5
BASE = np.uint64(hashing.BASE)


def characters(words: list[str]) -> np.ndarray:
    """Words as rows of character codes, padded with 0."""
    width = max(map(len, words))
    return np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)


def read_pieces(path: str) -> list[str]:
    """The pieces of a SentencePiece model that hold letters only, in lower case,
    with a space where they begin a word."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i).replace("▁", " ").lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p.lstrip(" ").isalpha() and len(p) - len(p.lstrip(" ")) < 2)


def fingerprints(pieces: list[str]) -> tuple[np.ndarray, int]:
    """A sorted array of the pieces' fingerprints, and the longest piece's length."""
    keys = []
    for piece in pieces:
        key = np.uint64(0)
        with np.errstate(over="ignore"):
            for c in piece:
                key = key * BASE + np.uint64(ord(c) + 1)
        keys.append(key)
    return np.sort(np.array(keys, np.uint64)), max(map(len, pieces))


def found_pieces(codes: np.ndarray, keys: np.ndarray, longest: int):
    """For each length, the number of the piece at every place of every word, or -1.
    A table of short hashes rules out most places before the search for a piece."""
    short = lambda k: (k * BASE) >> np.uint64(64 - SHORT_BITS)
    likely = np.zeros(1 << SHORT_BITS, bool)
    likely[short(keys)] = True
    rolling = np.zeros(codes.shape, np.uint64)
    for size in range(1, min(longest, codes.shape[1]) + 1):
        places = codes.shape[1] - size + 1
        rolling = rolling[:, :places] * BASE + codes[:, size - 1:] + np.uint64(1)
        piece = np.full(rolling.shape, -1, np.int32)
        place = np.nonzero(likely[short(rolling)] & (codes[:, size - 1:] > 0))
        key = rolling[place]
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        piece[place] = np.where(keys[at] == key, at, -1)
        yield size, piece


def word_scores(words: list[str], keys: np.ndarray, longest: int, chances: np.ndarray) -> np.ndarray:
    """Log probability of each word in each language, over all segmentations.
    ``chances`` has a row a piece and a last row for characters outside them."""
    out = np.zeros((len(words), chances.shape[1]))
    order = np.argsort([len(w) for w in words], kind="stable")
    for i in range(0, len(words), WORDS_AT_ONCE):
        part = order[i:i + WORDS_AT_ONCE]
        codes = characters([words[j] for j in part])
        table = dict(found_pieces(codes, keys, longest))
        sums = np.zeros((codes.shape[1] + 1, len(part), chances.shape[1]))
        sums[0] = 1
        for end in range(1, codes.shape[1] + 1):
            for size in range(1, min(longest, end) + 1):
                piece = table[size][:, end - size]
                used = np.flatnonzero((piece >= 0) | ((size == 1) & (codes[:, end - 1] > 0)))
                sums[end, used] += sums[end - size, used] * chances[piece[used]]
        # Long runs of unknown characters can fall below the least number there is.
        out[part] = np.log(np.maximum(sums[(codes > 0).sum(1), np.arange(len(part))], np.finfo(float).tiny))
    return out


def letter_words(batch: pa.RecordBatch, classes: np.ndarray):
    """The distinct words of letters in a batch (in lower case, long ones in blocks),
    which distinct piece each comes from, and the pieces of each slice."""
    _, pieces, parts = pieces_of(batch, "text", classes)
    words, owner = [], []
    for i, piece in enumerate(pieces):
        word = piece.decode("utf-8").lower().replace("̇", "").replace("'", "")
        if word.lstrip(" ").isalpha():
            for at in range(0, len(word), LONGEST_WORD):
                words.append(word[at:at + LONGEST_WORD])
                owner.append(i)
    return words, np.array(owner, np.int64), len(pieces), parts


def learn(spark: SparkSession, docs: DataFrame, pieces: list[str]) -> tuple:
    """Piece probabilities by language from all labelled ``docs`` (text, lang). What
    returns to the driver is one count a piece and language."""
    labelled = docs.where("text is not null and lang is not null").select("text", "lang")
    keys, longest = fingerprints(pieces)
    known = spark.sparkContext.broadcast((pretokens.character_classes(), keys))

    def count(batches):
        classes, keys = known.value
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                words, owner, n, parts = letter_words(own, classes)
                if not words:
                    continue
                times = sum(np.bincount(which, minlength=n) for _, which, _ in parts)[owner]
                total = np.zeros(len(keys))
                for i in range(0, len(words), WORDS_AT_ONCE):
                    codes = characters(words[i:i + WORDS_AT_ONCE])
                    for _, piece in found_pieces(codes, keys, longest):
                        word, at = np.nonzero(piece >= 0)
                        total += np.bincount(piece[word, at], times[i + word], len(keys))
                seen = np.flatnonzero(total)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(seen)), "piece": pa.array(seen, pa.int32()), "n": pa.array(total[seen])})

    found = labelled.mapInArrow(count, "lang string, piece int, n double").groupBy("lang", "piece").agg(F.sum("n")).collect()
    languages = sorted({r[0] for r in found})
    counts = np.full((len(keys) + 1, len(languages)), SMOOTHING)
    for lang, piece, n in found:
        counts[piece, languages.index(lang)] += n
    counts[-1] = SMOOTHING / len(keys)
    chances = counts / counts.sum(0)
    # What no language has speaks for none of them, not for the one with the fewest texts.
    unseen = (counts <= SMOOTHING).all(1)
    chances[unseen] = chances[unseen].min(1, keepdims=True, initial=1.0)
    return languages, keys, longest, chances


def identify(spark: SparkSession, docs: DataFrame, model: tuple) -> DataFrame:
    """``docs`` with lang_pred, score and fit. The score is the share of that language
    among all learned ones given the text (0 to 1). The fit is the log probability a
    character, with some room for short texts; it is low in a language that was not
    learned. A text that is null or has no letter gets ``und``, 0 and no fit, and so
    does every text if no language was learned."""
    known = spark.sparkContext.broadcast((pretokens.character_classes(), model))

    def run(batches):
        classes, (languages, keys, longest, chances) = known.value
        for batch in batches:
            words, owner, n, parts = letter_words(batch, classes)
            scores, lettered = np.zeros((n, max(1, len(languages)))), np.zeros(n, bool)
            fits, sizes = np.zeros(scores.shape), np.zeros(n)
            if words and languages:
                found, size = word_scores(words, keys, longest, chances), np.array([len(w) for w in words])
                np.add.at(scores, owner, found)
                np.add.at(fits, owner, np.maximum(found, WORST_FIT * size[:, None]))
                np.add.at(sizes, owner, size)
                lettered[owner] = True
            for rows, which, bounds in parts:
                total = np.vstack([np.zeros(scores.shape[1]), np.cumsum(scores[which], 0)])[bounds]
                total = np.diff(total, axis=0)
                any_letter = np.diff(np.r_[0, np.cumsum(lettered[which])][bounds]) > 0
                best = total.argmax(1)
                share = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1)
                fit = np.diff(np.vstack([np.zeros(fits.shape[1]), np.cumsum(fits[which], 0)])[bounds], axis=0)
                size = np.maximum(1, np.diff(np.r_[0, np.cumsum(sizes[which])][bounds]))
                fit = fit[np.arange(len(best)), best] / size + SHORT_TEXT / np.sqrt(size)
                yield extend(rows, lang_pred=pa.array([languages[b] if ok else UNKNOWN for b, ok in zip(best, any_letter)],
                                                      pa.string()), score=pa.array(np.where(any_letter, share, 0.0)),
                             fit=pa.array(fit, mask=~any_letter))

    return docs.mapInArrow(run, extended(docs, StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                                         StructField("fit", DoubleType())))


def least_fits(found: DataFrame) -> dict[str, float]:
    """The least fit by language that a text needs to count as one of it, from all labelled
    texts in ``found`` (lang, fit): what all but one in a thousand reach, with some room for
    other kinds of text, and more room where few texts show the range."""
    fits = found.where("lang is not null and fit is not null").groupBy("lang").agg(
        F.percentile_approx("fit", 0.001), F.count(F.lit(1)))
    return {lang: least - ROOM - n ** -0.5 for lang, least, n in fits.collect()}


def held_out() -> Column:
    """Every third document or so by a checksum of its id is left out of learning."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1


def learn_from_documents(spark: SparkSession, docs: DataFrame, pieces_path: str | None = None) -> tuple:
    """A model from the documents that are not held out. ``pieces_path`` defaults to
    the SentencePiece vocabulary in TOKENIZER_DIR."""
    path = pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return learn(spark, docs.where(~held_out()), read_pieces(path))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: whether it was held out, its predicted language and the score."""
    docs = read_table(spark, root, "documents")
    found = identify(spark, docs.select("doc_id", "text"), learn_from_documents(spark, docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
