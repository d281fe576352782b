"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, as ``(spark, docs, folder)``, and returns what it
keeps. ``run`` applies them in order to the ``documents`` table of a folder and writes each result as
Parquet in the shared work folder before the next stage reads it. Null texts count as empty, which the first stage
drops; repeated rows are near-duplicates with equal ids and stay together; further columns pass through all stages but the last.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import decontaminate, language, packing, repeats, simhash
from tabulon.llm.columns import free_name
from tabulon.session import fresh_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops texts without a letter, and those that no language's model codes in fewer bits than they have."""
    into = free_name(docs, "_language")
    found = language.identify(docs, language.fit(docs), into=into)
    return found.where(f"{into}.lang <> 'und' AND {into}.bits_per_byte < 8").select(docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    return simhash.keep_first(docs, words=3, max_bits=3)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts strings of 200 bytes that occur more than once; characters cut in two go with them."""
    cut = repeats.cut_repeats(docs, length=200, whole_characters=True)
    return cut.withColumn("text", F.make_valid_utf8(F.col("text.text").cast("string"))).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the ``benchmark`` table."""
    into = free_name(docs, "_leaks")
    found = decontaminate.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"), into=into)
    return found.where(F.size(into) == 0).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places the tokens of all documents left in sequences of 4,096."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_near_duplicate),
    ("repeats", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's ``documents``."""
    kept = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_folder(spark, name)
        stage(spark, kept, folder).write.parquet(path)
        kept = spark.read.parquet(path)
    return kept
