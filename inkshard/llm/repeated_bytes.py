"""Removal of long byte strings that occur more than once in a corpus.

Prefix-free parsing: a rolling hash of a few bytes triggers phrase ends, so equal
text is cut alike wherever it stands. The parse of the corpus is then sorted by
what follows each phrase end: a phrase with its context that stands there twice
repeats as a whole, one that stands there once and alone repeats nowhere. Only
where different phrases meet the same context, at the edges of repeats, are single
suffixes of the dictionary's phrases put in order and compared. Suffixes are
ordered by fingerprints of the compared length, as only their equality counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

from inkshard.llm import hashing
from inkshard.llm.corpus import (
    BUCKETED, Workspace, answer, bucket_count, each_chunk, exchange, extend, extended, pack, scatter, text_bytes,
    unpack_columns, with_answers,
)
from inkshard.session import read_table

TRIGGER_BYTES = 8
WHOLE, EDGE = 1, 2


def triggers(data: np.ndarray, reach: int) -> np.ndarray:
    """Where strings of a few bytes begin whose hash ends a phrase: so many that of 100
    places about 99 have one within ``reach`` bytes."""
    bits = max(1, (reach // 4).bit_length() - 1)
    found = [np.zeros(0, np.int64)]
    for i in range(0, len(data) - TRIGGER_BYTES + 1, hashing.BLOCK):
        part = np.lib.stride_tricks.sliding_window_view(data[i:i + hashing.BLOCK + TRIGGER_BYTES - 1], TRIGGER_BYTES)
        short = hashing.mix(np.ascontiguousarray(part).view(np.uint64).ravel())
        found.append(i + np.flatnonzero(short >> np.uint64(64 - bits) == 0))
    return np.concatenate(found)


def phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of strings of ``length`` bytes that share their first trigger: first
    start, number of starts and trigger of each run. Strings with no trigger in
    their first three quarters are runs of their own, with no trigger (-1)."""
    reach = length * 3 // 4
    trigger = triggers(data, reach)
    text = np.searchsorted(offsets, trigger, side="right") - 1
    begin, end = offsets[text], offsets[text + 1]
    before = np.r_[-1, trigger[:-1]] + 1 if len(trigger) else trigger
    first = np.maximum(np.maximum(before, begin), trigger - reach)
    last = np.minimum(trigger, end - length)
    used = (last >= first) & (trigger + TRIGGER_BYTES <= end)
    first, last, trigger = first[used], last[used], trigger[used]
    edge = np.zeros(len(data) + 1, np.int8)
    starts = np.flatnonzero(np.diff(offsets) >= length)
    np.add.at(edge, offsets[starts], 1)
    np.add.at(edge, offsets[starts + 1] - length + 1, -1)
    np.add.at(edge, first, -1)
    np.add.at(edge, last + 1, 1)
    alone = np.flatnonzero(np.cumsum(edge[:-1], dtype=np.int8))
    return (np.r_[first, alone], np.r_[last - first + 1, np.ones(len(alone), np.int64)],
            np.r_[trigger, np.full(len(alone), -1)])


def remove_repeated_bytes(spark: SparkSession, docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with the columns kept_bytes, n_bytes, n_removed and n_spans.

    Texts count as UTF-8 bytes. A byte goes if a string of ``length`` bytes that
    covers it also starts anywhere else, in another text or the same one; no
    string crosses texts, and all are judged on the input. n_spans counts the
    maximal removed runs. Null texts count as empty. Repeated rows are separate
    texts, so long ones remove each other whole.
    """
    work = Workspace(spark)
    buckets = bucket_count(spark, docs)
    chunks = work.store("chunks", pack(docs))
    context = length - length * 3 // 4

    def parse(chunk, batch):
        data, offsets = text_bytes(batch.column("text"))
        windows = hashing.Windows(data)
        first, count, trigger = phrases(data, offsets, length)
        whole = windows.of(first, first + count - 1 + length)
        follows = whole.copy()
        met = trigger >= 0
        follows[met] = windows.of(trigger[met], trigger[met] + context)
        whole = hashing.mix(whole + count.astype(np.uint64))
        yield from scatter(chunk, follows, buckets, follows, whole, first.astype(np.uint32), count.astype(np.uint16))

    def compare_phrases(chunks, follows, whole, first, count):
        order = np.lexsort((whole, follows))
        new_context = np.r_[True, follows[order][1:] != follows[order][:-1]]
        new = new_context | np.r_[True, whole[order][1:] != whole[order][:-1]]
        start = np.flatnonzero(new)
        times = np.diff(np.r_[start, len(order)])
        context_of = np.cumsum(new_context[start]) - 1
        variants = np.bincount(context_of)[context_of]
        kind = np.repeat(np.where(times > 1, WHOLE, 0), times)
        kind[start] += np.where(variants > 1, EDGE, 0)
        told = kind > 0
        at = order[told]
        yield from answer(chunks[at], first[at], count[at], kind[told].astype(np.uint8))

    found = work.store("phrases", exchange(each_chunk(chunks, parse, BUCKETED), buckets,
                                           (np.uint64, np.uint64, np.uint32, np.uint16), compare_phrases))

    def suffixes(chunk, batch, parts):
        data, _ = text_bytes(batch.column("text"))
        told = [unpack_columns(part, np.uint32, np.uint16, np.uint8) for part in parts]
        if told:
            first, count, kind = (np.concatenate(c).astype(np.int64) for c in zip(*told))
            first, count = first[kind >= EDGE], count[kind >= EDGE]
            at = np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)
            keys = hashing.Windows(data).of(at, at + length)
            yield from scatter(chunk, keys, buckets, keys, at.astype(np.uint32))

    def compare_suffixes(chunks, keys, places):
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        at = order[np.r_[same, False] | np.r_[False, same]]
        yield from answer(chunks[at], places[at], np.ones(len(at), np.uint16), np.full(len(at), WHOLE, np.uint8))

    edges = work.store("edges", exchange(each_chunk(with_answers(chunks, found), suffixes, BUCKETED), buckets,
                                         (np.uint64, np.uint32), compare_suffixes))

    def cut(chunk, batch, parts):
        data, offsets = text_bytes(batch.column("text"))
        edge = np.zeros(len(data) + 1, np.int32)
        for part in parts:
            first, count, kind = unpack_columns(part, np.uint32, np.uint16, np.uint8)
            first, count = (x[kind & WHOLE > 0].astype(np.int64) for x in (first, count))
            np.add.at(edge, first, 1)
            np.add.at(edge, first + count - 1 + length, -1)
        gone = np.cumsum(edge[:-1]) > 0
        begins = gone & ~np.r_[False, gone[:-1]]
        starts = offsets[:-1][np.diff(offsets) > 0]
        begins[starts] = gone[starts]
        removed, runs = (np.diff(np.r_[0, np.cumsum(mask)][offsets]) for mask in (gone, begins))
        kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
        yield extend(batch, kept_bytes=pa.array(kept, pa.binary()), n_bytes=pa.array(np.diff(offsets)),
                     n_removed=pa.array(removed), n_spans=pa.array(runs))

    schema = extended(docs, StructField("kept_bytes", BinaryType()),
                      *(StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")))
    return each_chunk(with_answers(chunks, found.unionByName(edges)), cut, schema)


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, how many lie in a string of 400 bytes that occurs
    more than once, in how many runs, and the SHA-256 of the others."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return remove_repeated_bytes(spark, docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
