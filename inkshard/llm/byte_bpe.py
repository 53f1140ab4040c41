"""Byte-level BPE encoding and decoding of whole corpora.

Texts are split into pieces, and each distinct piece of the corpus is encoded
once: chunks send their distinct pieces to buckets by fingerprint, a bucket encodes
every piece it gets for the first time, and the ids return to the chunks, which put
them back at every position. Decoding looks ids up in the table of token bytes,
whose size the vocabulary fixes, so every task holds it.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField

from inkshard.llm import pretokens
from inkshard.llm.corpus import (
    BUCKETED, PARTS, Workspace, bucket_count, each_chunk, extend, extended, pack, slices, text_bytes, with_answers,
)
from inkshard.session import read_table

WORDS_CHUNK = 4 << 20
SLICE = 1 << 20


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file, read on the driver; its size is fixed."""
    with open(path, "rb") as f:
        return pretokens.ranks_of(f.read())


def pieces_of(batch: pa.RecordBatch, text: str, classes: np.ndarray):
    """The distinct pieces of a batch in the order of fingerprints, and for each
    slice of the batch its rows, the number of each of its pieces in that order and
    the number of pieces before each row."""
    parts, keys, words = [], [], []
    for rows in slices(batch, text, SLICE):
        data, offsets = text_bytes(rows.column(text))
        starts = pretokens.split(data, offsets, classes)
        found, first, which = pretokens.distinct(data, starts)
        ends = np.r_[starts[1:], len(data)][:len(starts)]
        whole = data.tobytes()
        keys.append(found)
        words += [whole[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
        parts.append((rows, which, np.searchsorted(starts, offsets)))
    if not parts:
        return np.zeros(0, np.uint64), [], []
    every, first, which = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    cuts = np.cumsum([0, *map(len, keys)])
    parts = [(rows, which[cuts[i]:cuts[i + 1]][own], bounds) for i, (rows, own, bounds) in enumerate(parts)]
    return every, [words[i] for i in first.tolist()], parts


def encode(spark: SparkSession, docs: DataFrame, ranks: dict[bytes, int], text: str = "text") -> DataFrame:
    """``docs`` with token_ids: the ids of each text as little-endian unsigned
    32-bit integers, without special tokens. Null and empty texts have none."""
    work = Workspace(spark)
    buckets = bucket_count(spark, docs, text)
    known = spark.sparkContext.broadcast((pretokens.character_classes(), ranks))
    chunks = work.store("chunks", pack(docs, text, WORDS_CHUNK), bucket_by="chunk")

    def ask(chunk, batch):
        keys, words, _ = pieces_of(batch, text, known.value[0])
        bucket = ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
        used, first = np.unique(bucket, return_index=True)
        for b, i, j in zip(used, first, [*first[1:], len(words)]):
            sizes = np.array([len(w) for w in words[i:j]], np.uint32)
            yield row(pa.array([b], pa.int32()), chunk, b, sizes, np.frombuffer(b"".join(words[i:j]), np.uint8))

    def row(bucket, chunk, b, sizes, values):
        body = np.r_[np.uint32(len(sizes)), sizes].tobytes() + values.tobytes()
        packed = np.array([b, len(body)], np.uint32).tobytes() + pa.compress(body, "zstd", asbytes=True)
        columns = {"chunk": pa.array([chunk], pa.int64()), "part": pa.array([packed], pa.binary())}
        return pa.RecordBatch.from_pydict(({"bucket": bucket} if bucket is not None else {}) | columns)

    def opened(part, dtype):
        b, size = np.frombuffer(part, np.uint32, 2).tolist()
        body = pa.decompress(part[8:], size, "zstd", asbytes=True)
        n = int(np.frombuffer(body, np.uint32, 1)[0])
        return b, np.frombuffer(body, np.uint32, n, 4), np.frombuffer(body, dtype, -1, 4 + 4 * n)

    def encode_once(batches):
        encoder, seen = pretokens.encoding(known.value[1]), {}
        for batch in batches:
            for chunk, part in zip(batch.column("chunk").to_pylist(), batch.column("part").to_pylist()):
                b, sizes, values = opened(part, np.uint8)
                ends, whole, ids = np.cumsum(sizes).tolist(), values.tobytes(), []
                for i, j in zip([0, *ends], ends):
                    word = whole[i:j]
                    if word not in seen:
                        seen[word] = array("I", encoder.encode_ordinary(word.decode("utf-8"))).tobytes()
                    ids.append(seen[word])
                sizes = np.array([len(x) // 4 for x in ids], np.uint32)
                yield row(None, chunk, b, sizes, np.frombuffer(b"".join(ids), np.uint32))

    asked = each_chunk(chunks, ask, BUCKETED)
    encoded = work.store("encoded", asked.repartitionById(buckets, F.col("bucket")).mapInArrow(encode_once, PARTS))

    def reassemble(chunk, batch, parts):
        _, _, rows = pieces_of(batch, text, known.value[0])
        told = sorted((opened(p, np.uint32) for p in parts), key=lambda x: x[0])
        sizes = np.concatenate([np.zeros(0, np.uint32), *(x[1] for x in told)])
        values = np.concatenate([np.zeros(0, np.uint32), *(x[2] for x in told)])
        offsets = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
        for own, which, bounds in rows:
            ids, ends = pretokens.gather(values, offsets, which)
            cuts = ends[bounds]
            yield extend(own, token_ids=pa.array([ids[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()))

    return each_chunk(with_answers(chunks, encoded), reassemble, extended(docs, StructField("token_ids", BinaryType())))


def decode(spark: SparkSession, tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``tokens`` with text_bytes: the bytes that each row's token_ids stand for.
    An id outside the vocabulary is an error; null ids count as none."""
    ids = np.zeros(max(ranks.values()) + 2, np.int64)
    table = sorted(ranks.items(), key=lambda x: x[1])
    ids[[i + 1 for _, i in table]] = [len(t) for t, _ in table]
    known = spark.sparkContext.broadcast((np.frombuffer(b"".join(t for t, _ in table), np.uint8), np.cumsum(ids)))

    def run(batches):
        values, offsets = known.value
        for batch in batches:
            for rows in slices(batch, "token_ids", SLICE):
                data, cuts = text_bytes(rows.column("token_ids"))
                out, ends = pretokens.gather(values, offsets, np.frombuffer(data.tobytes(), np.uint32).astype(np.int64))
                cuts = ends[cuts // 4]
                texts = [out[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                yield extend(rows, text_bytes=pa.array(texts, pa.binary()))

    return tokens.mapInArrow(run, extended(tokens, StructField("text_bytes", BinaryType())))


def encoded_documents(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: how many tokens it has, and the SHA-256 of its ids and of the
    text decoded from them. ``vocabulary`` is a rank file; by default the one for
    many languages in the folder that TOKENIZER_DIR names."""
    ranks = read_ranks(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    tokens = encode(spark, docs, ranks).select("doc_id", "token_ids")
    return decode(spark, tokens, ranks).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text_bytes", 256).alias("decoded_sha256"))
