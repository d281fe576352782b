"""Ready-made corpus jobs over a folder of tables (``<folder>/<table>.parquet``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.llm import decontaminate, extract, language, ngrams, packing, quality, repeats, simhash, token_files, tokens, topk, whitening
from tabulon.session import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out():
    """One document in three never serves to learn from, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from the labelled ones not held out."""
    docs = _table(spark, folder, "documents")
    trees = language.fit(docs.where(~_held_out()).select("doc_id", "text", "lang"))
    found = language.identify(docs.select("doc_id", "text"), trees)
    return found.select("doc_id", _held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"), F.col("language.bits_per_byte").alias("bits_per_byte"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), words=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 4,096 tokens.

    The tokenizer file is read from the folder in the environment variable TOKENIZER_DIR.
    """
    return packing.pack(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage of a document that repeats a benchmark item with few edits."""
    found = decontaminate.find_leaks(_table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", F.col("leak.item").alias("item_id"), "leak.start", "leak.end", "leak.edits")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the 200-byte strings that occur more than once."""
    kept = repeats.cut_repeats(_table(spark, folder, "documents").select("doc_id", "text"), length=200)
    return kept.select("doc_id", "text.n_bytes", "text.n_removed", "text.n_spans", F.sha2("text.text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length."""
    pages = extract.extract(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary.

    The vocabulary file is read from the folder in the environment variable TOKENIZER_DIR.
    """
    pieces = tokens.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return tokens.count_tokens(_table(spark, folder, "documents").select("doc_id", "text"), pieces).select("doc_id", "n_tokens")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding, by inner product."""
    return topk.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def document_quality(spark: SparkSession, folder: str, sample_rows: int = 6_000) -> DataFrame:
    """The quality score of every document, learned from about ``sample_rows`` labelled ones not held out."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "n_chars")
    labels = _table(spark, folder, "labels").where(~_held_out() & F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("label"))
    share = min(1.0, sample_rows / max(labels.count(), 1))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    model = quality.fit(docs.join(F.broadcast(sample), "doc_id"), numbers=("n_chars",))
    scored = quality.score(docs, model, numbers=("n_chars",))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log score and perplexity under a trigram model of the whole corpus."""
    scored = ngrams.backoff_scores(_table(spark, folder, "documents").select("doc_id", "text"), order=3)
    return scored.select("doc_id", "n_words", "log_score", F.exp(-F.try_divide("log_score", "n_words")).alias("perplexity"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four leading whitened components of every embedding.

    ``deviation`` is a whole number of 64 bits, and null where it does not fit.
    """
    return whitening.whiten(_table(spark, folder, "embeddings"), components=4).withColumn("deviation", F.expr("try_cast(deviation AS long)"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as files of token ids in the shared work folder, and what those files hold for each.

    The tokenizer file is read from the folder in the environment variable TOKENIZER_DIR.
    """
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_tokens(_table(spark, folder, "documents"), fresh_folder(spark, "tokens"), tokenizer)
    return token_files.read_tokens(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
