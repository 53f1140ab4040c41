"""Removal of word passages that occur earlier in the corpus.

Fixed-block anchors: every document is cut into non-overlapping reference blocks
of half a window. Any window of ``window`` words contains at least one whole
block, so a repeated window shows as a block that equals some rolling window of
half the length elsewhere. All rolling windows probe the blocks; the hits mark
where repeats can lie, are extended to whole windows, and each distinct window
keeps only its first place.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from inkshard.llm import hashing
from inkshard.llm.corpus import (
    BUCKETED, Workspace, answer, bucket_count, each_chunk, exchange, extend, extended, pack, scatter, text_bytes,
    unpack_columns, with_answers,
)
from inkshard.session import read_table

POSITION_BITS = 27


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` with the columns kept_text, n_words and n_removed.

    A word goes if it lies in a window of ``window`` words that also starts
    earlier: in a document with a smaller doc_id, or earlier in the same one.
    kept_text holds the other words, joined by single spaces. Rows with the same
    doc_id count as separate documents in a fixed order, null ids first. Null and
    empty texts have no words and an empty kept_text.
    """
    work = Workspace(spark)
    buckets = bucket_count(spark, docs)
    ordered = docs.repartitionByRange(buckets, "doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    chunks = work.store("chunks", pack(ordered))
    block = (window + 1) // 2

    def probe(chunk, batch):
        """Every rolling window of block length: 36 bits of its key, whether it is
        a reference block, and its place."""
        items, bounds = hashing.words(*text_bytes(batch.column("text")))
        at = hashing.inside(bounds, block)
        keys = hashing.sequences(items, block)[at]
        owner = np.repeat(bounds[:-1], np.maximum(np.diff(bounds) - block + 1, 0))
        reference = ((at - owner) % block == 0).astype(np.uint64)
        packed = (keys << np.uint64(POSITION_BITS + 1)) | (reference << np.uint64(POSITION_BITS)) | at.astype(np.uint64)
        yield from scatter(chunk, keys, buckets, packed)

    def hits(chunks, packed):
        """Places whose key also stands elsewhere and belongs to a reference block."""
        order = np.argsort(packed, kind="stable")
        packed, chunks = packed[order], chunks[order]
        key = packed >> np.uint64(POSITION_BITS + 1)
        start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        size = np.diff(np.r_[start, len(key)])
        reference = np.maximum.reduceat((packed >> np.uint64(POSITION_BITS)) & np.uint64(1), start)
        found = np.repeat((size > 1) & (reference > 0), size)
        place = (packed[found] & np.uint64((1 << POSITION_BITS) - 1)).astype(np.uint32)
        yield from answer(chunks[found], place)

    found = work.store("hits", exchange(each_chunk(chunks, probe, BUCKETED), buckets, (np.uint64,), hits))

    def extend_hits(chunk, batch, parts):
        """Whole windows around hits, for the exact comparison."""
        items, bounds = hashing.words(*text_bytes(batch.column("text")))
        hit = np.zeros(len(items) + 1, np.int64)
        for part in parts:
            hit[unpack_columns(part, np.uint32)[0] + 1] = 1
        before = np.cumsum(hit)
        at = hashing.inside(bounds, window)
        at = at[before[at + window - block + 1] > before[at]]
        keys = hashing.sequences(items, window)[at]
        more = hashing.sequences(items, window, first=window)[at].astype(np.uint32)
        yield from scatter(chunk, keys, buckets, keys, more, at.astype(np.uint32))

    def later(chunks, keys, more, places):
        """Windows that an earlier one equals, by 96 bits; they come in corpus order."""
        order = np.lexsort((more, keys))
        keys, more = keys[order], more[order]
        again = order[1:][(keys[1:] == keys[:-1]) & (more[1:] == more[:-1])]
        yield from answer(chunks[again], places[again])

    sent = each_chunk(with_answers(chunks, found), extend_hits, BUCKETED)
    repeats = work.store("repeats", exchange(sent, buckets, (np.uint64, np.uint32, np.uint32), later))
    work.drop("hits")

    def cut(chunk, batch, parts):
        data, offsets = text_bytes(batch.column("text"))
        texts = [data[a:b].tobytes().split() for a, b in zip(offsets, offsets[1:])]
        bounds = np.r_[0, np.cumsum([len(t) for t in texts])].astype(np.int64)
        edge = np.zeros(bounds[-1] + window + 1, np.int64)
        for part in parts:
            places = unpack_columns(part, np.uint32)[0]
            edge[places] += 1
            edge[places + window] -= 1
        keep = np.cumsum(edge)[:bounds[-1]] == 0
        kept = [b" ".join(compress(t, keep[a:b])) for t, a, b in zip(texts, bounds, bounds[1:])]
        removed = np.diff(np.r_[0, np.cumsum(~keep)][bounds])
        yield extend(batch, kept_text=pa.array(kept, pa.binary()).cast(pa.string()),
                     n_words=pa.array(np.diff(bounds)), n_removed=pa.array(removed))

    schema = extended(docs, StructField("kept_text", StringType()), StructField("n_words", LongType()),
                      StructField("n_removed", LongType()))
    return each_chunk(with_answers(chunks, repeats), cut, schema)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many repeat an earlier passage of 20 words or
    more, and the SHA-256 of the text without them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_passages(spark, docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
