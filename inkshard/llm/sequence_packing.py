"""Packing of tokenised documents into training sequences of one length.

Documents are cut at multiples of the sequence length. The pieces go to random
groups, and each group packs its own first-fit decreasing: whole pieces fill a
sequence each, the ends of documents share the others. A tournament tree over the
room left in the sequences finds the first that fits in logarithmic time.
"""

from __future__ import annotations

import json
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from inkshard.llm import hashing, pretokens
from inkshard.llm.byte_bpe import pieces_of
from inkshard.session import read_table

GROUP_PIECES = 8192
MOST_KNOWN = 1_000_000


def first_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each size: largest first, each into the first bin with room."""
    leaves = 1
    while leaves < len(sizes):
        leaves *= 2
    room = [capacity] * (2 * leaves)  # node i holds the most room below it
    bins = [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, node = sizes[item], 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item] = node - leaves
        room[node] -= size
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins


def read_tokenizer(path: str) -> tuple[dict[bytes, int], dict[str, int], str]:
    """Ranks, special tokens and the text of a byte-level BPE tokenizer file."""
    with open(path, encoding="utf-8") as f:
        text = f.read()
    spec = json.loads(text)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # Tokens are spelt in printable characters: bytes that are not printable stand
    # in the file as the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spelt = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    ranks = {bytes(spelt[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return ranks, special, text


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer: str, length: int = 1024,
                   end_id: int = 0) -> DataFrame:
    """Pieces of tokenised documents and their places in sequences.

    A document is the ids of its text by the tokenizer file and then ``end_id``;
    null texts count as empty. Where a text spells out a special token, it gets that
    token's id, as from the tokenizer itself. Columns: doc_id, start (ids of the document before
    the piece), length, token_ids (little-endian unsigned 32-bit), doc_tokens,
    sequence_id and offset. Offsets in a sequence have no gaps. Rows that share a
    doc_id are separate documents.
    """
    ranks, special, spec = read_tokenizer(tokenizer)
    known = spark.sparkContext.broadcast((pretokens.character_classes(), ranks, spec))
    rows, size = docs.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    groups = (rows + size // length) // GROUP_PIECES + 1  # a token has a byte or more
    columns = ["doc_id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
    schema = StructType([docs.schema["doc_id"] if c == "doc_id" else StructField(
        c, BinaryType() if c == "token_ids" else LongType()) for c in columns])

    def tokenise(batches):
        from pyspark import TaskContext
        from tokenizers import Tokenizer

        classes, ranks, spec = known.value
        encoder, seen, number = pretokens.encoding(ranks), {}, TaskContext.get().partitionId() << 32
        whole = None  # knows special tokens, and is read only where a text holds one

        def ids_of(word: bytes) -> bytes:
            if word not in seen:
                if len(seen) > MOST_KNOWN:
                    seen.clear()
                seen[word] = np.array(encoder.encode_ordinary(word.decode("utf-8")), np.uint32).tobytes()
            return seen[word]

        for batch in batches:
            _, words, parts = pieces_of(batch, "text", classes)
            coded = [ids_of(w) for w in words]
            offsets = np.r_[0, np.cumsum([len(c) // 4 for c in coded])].astype(np.int64)
            values = np.frombuffer(b"".join(coded), np.uint32)
            for rows, which, bounds in parts:
                ids, ends = pretokens.gather(values, offsets, which)
                cuts, texts = ends[bounds], rows.column("text")
                marked = np.zeros(rows.num_rows, bool)
                for token in special:
                    marked |= pc.fill_null(pc.match_substring(texts, token), False).to_numpy(zero_copy_only=False)
                out = {c: [] for c in ("row", "start", "length", "token_ids", "doc_tokens")}
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    own = ids[a:b]
                    if marked[i]:
                        whole = whole or Tokenizer.from_str(spec)
                        own = np.array(whole.encode(texts[i].as_py(), add_special_tokens=False).ids, np.uint32)
                    own = np.r_[own, np.uint32(end_id)].astype(np.uint32)
                    for start in range(0, len(own), length):
                        piece = own[start:start + length]
                        for c, v in zip(out, (i, start, len(piece), piece.tobytes(), len(own))):
                            out[c].append(v)
                row = out.pop("row")
                numbers = number + np.arange(len(row))
                number += len(row)
                group = (hashing.mix(numbers.astype(np.uint64)) % np.uint64(groups)).astype(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": rows.column("doc_id").take(pa.array(row))} | {
                        c: pa.array(v, pa.binary() if c == "token_ids" else pa.int64()) for c, v in out.items()} | {
                        "sequence_id": pa.array(group),
                        "offset": pa.array(np.zeros(len(row), np.int64))})

    def pack_group(table: pa.Table) -> pa.Table:
        sizes = table.column("length").to_numpy()
        bins = np.array(first_fit_decreasing(sizes.tolist(), length))
        order = np.argsort(bins, kind="stable")
        before = np.r_[0, np.cumsum(sizes[order])[:-1]]
        fresh = np.r_[True, np.diff(bins[order]) > 0]
        offset = before - np.maximum.accumulate(np.where(fresh, before, 0))
        group = table.column("sequence_id").to_numpy()[order]
        table = table.take(pa.array(order))
        return table.set_column(5, "sequence_id", pa.array((group << 31) + bins[order])).set_column(
            6, "offset", pa.array(offset))

    # Until its group is packed, a piece has the group's number as sequence_id.
    return docs.select("doc_id", "text").mapInArrow(tokenise, schema).groupBy("sequence_id").applyInArrow(
        pack_group, schema)


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens, with a checksum of each
    piece. ``tokenizer`` defaults to the byte-level one in TOKENIZER_DIR."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(spark, read_table(spark, root, "documents"), path).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
