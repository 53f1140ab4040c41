"""From raw documents to training sequences: the text operators in a row.

Each stage works on all documents that the one before it kept, and its decisions
take effect. ``run`` stores every stage's result and reads it back for the next, so
a stage that is lost is repeated from the last stored one. Earlier ones are deleted.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkshard.llm.corpus import Workspace
from inkshard.llm.language_id import UNKNOWN, identify, learn_from_documents, least_fits
from inkshard.llm.near_duplicates import near_duplicate_groups
from inkshard.llm.repeated_bytes import remove_repeated_bytes
from inkshard.llm.secret_scan import find_secrets, redact
from inkshard.llm.sequence_packing import pack_documents
from inkshard.session import read_table

LEAST_SCORE = 0.5
PASSAGE_BYTES = 200  # about 35 words


def carried(docs: DataFrame) -> DataFrame:
    """doc_id and text, and all columns but the text in one, so that no name can
    clash with a column that an operator adds."""
    return docs.select("doc_id", "text", F.struct(*(docs[f"`{c}`"] for c in docs.columns if c != "text")).alias("carried"))


def restored(found: DataFrame, columns: list[str]) -> DataFrame:
    """The columns that ``carried`` took in, with the present text and its length."""
    length = F.when(F.col("text").isNotNull(), F.length("text").cast("long")).alias("n_chars")
    return found.select(*(F.col("text") if c == "text" else length if c == "n_chars" else F.col(f"carried.`{c}`")
                          for c in columns))


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep texts in a language of the labelled documents. A text goes if it has no
    letters, is of no clear language, or fits its likeliest language worse than the
    labelled texts do. Without any labels nothing can be told, and all stay."""
    model = learn_from_documents(spark, docs)
    if not model[0]:
        return docs
    found = Workspace(spark).store("identified", identify(spark, carried(docs), model))
    fits = F.lit(False)
    for lang, least in least_fits(found.select("carried.lang", "fit")).items():
        fits = fits | ((F.col("lang_pred") == lang) & (F.col("fit") >= least))
    return restored(found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SCORE) & fits), docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return restored(near_duplicate_groups(spark, carried(docs)).where("first_of_group"), docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur more than once. Characters of
    which a cut leaves only some bytes go whole. Every document stays."""
    found = remove_repeated_bytes(spark, carried(docs), PASSAGE_BYTES)
    left = F.replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), F.lit("\N{REPLACEMENT CHARACTER}"), F.lit(""))
    return restored(found.withColumn("text", F.when(F.col("n_removed") > 0, left).otherwise(F.col("text"))), docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace passwords, keys and tokens by a mark. Every document stays."""
    found = find_secrets(spark, carried(docs))
    return restored(found.withColumn("text", redact(F.col("text"), F.col("spans"))), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of 1,024 tokens, as pieces of documents with their ids."""
    return pack_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("known languages", known_languages),
    ("distinct documents", distinct_documents),
    ("without repeats", without_repeats),
    ("without secrets", without_secrets),
    ("packed", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table below ``root``."""
    work, docs = Workspace(spark), read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.store(f"stage{number}", stage(spark, docs, root))
        work.drop(f"stage{number - 1}")
    return docs
