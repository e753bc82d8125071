"""End-to-end jobs over a folder of tables: ``job(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mcqspark.llm import (chat_format, decontaminate, language_id, manifest, near_dedup, quality, resample, sentence_pieces,
                          sharding, source_mix, token_counts, token_store, url_filter)
from mcqspark.session import scratch_dir
from mcqspark.sources.tables import read_table


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its shingle set's size and the group of texts it repeats, by three-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), width=3, percent=85)


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its word counts, the verdict of the base rules and the final one."""
    rated = quality.rate_quality(read_table(spark, folder, "documents").select("doc_id", "text"),
                                 read_table(spark, folder, "labels"))
    return rated.select("doc_id", *quality.COUNTS, "base_failed", "kept", *quality.RATIOS)


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its shard out of eight of nearly equal size and its place there."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that a mix of all sources by weights 3, 1, 2 takes of it."""
    mixed = source_mix.mix_sizes(read_table(spark, folder, "documents"), weights=(3, 1, 2), share=1.5, max_epochs=2)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


#: Hosts and paths whose pages are wanted or not.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, the URL rule that fits it and whether the page is allowed or blocked."""
    pages = read_table(spark, folder, "pages")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(pages, rules, url_filter.html_links(pages))


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to searchable binary files; per document, what they hold."""
    out = scratch_dir(spark, "token_files")
    token_store.write_token_files(read_table(spark, folder, "documents"), tokenizer_path(), out)
    return token_store.read_token_files(spark, out)


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its bytes and tokens, and whether it is longer than 512 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_path(), limit=512)


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its language as learned from two thirds of the documents; the rest is held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    trees = language_id.learn_languages(docs.where(~held_out))
    named = language_id.identify_languages(docs.select("doc_id", "text"), trees)
    return named.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that repeats a benchmark item's text, with the item and the edits between them."""
    marked = decontaminate.mark_benchmark_passages(read_table(spark, folder, "documents").select("doc_id", "text"),
                                                   read_table(spark, folder, "benchmark"))
    return marked.select("doc_id", F.explode("leaked").alias("leak")).select("doc_id", "leak.*")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and read them back: per conversation, its turns' and its loss texts' digests."""
    template = chat_format.MarkedTurns()
    return chat_format.digest_chats(chat_format.format_chats(turns, template), template)


def piece_ids_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many ids its text has under a SentencePiece model, and digests of them and of their text."""
    model = tokenizer_path("piece_bpe_32k.model")
    encoded = sentence_pieces.encode_texts(read_table(spark, folder, "documents"), model)
    return sentence_pieces.decode_ids(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much it resembles the benchmark, and its rank in a draw of a quarter of all by that."""
    scored = resample.score_documents(read_table(spark, folder, "documents").select("doc_id", "text"),
                                      read_table(spark, folder, "benchmark"))
    return resample.draw(scored, percent=25, min_words=20).select("doc_id", "n_features", "weight", "score", "rank")


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the dataset's root digest; half of them without their line breaks, which must fail.

    Per document, its digest, its source's and the dataset's, a digest of its proof, the root that follows from the
    document as presented, and whether that is the dataset's.
    """
    docs = read_table(spark, folder, "documents")
    altered = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    before = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    built = manifest.build_manifest(docs.select("doc_id", "source", manifest.row_digest([*before, F.col("text")]).alias("leaf"),
                                                manifest.row_digest([*before, F.coalesce(altered, "text")]).alias("presented")))
    return manifest.find_proofs(built).select(
        "doc_id", "leaf", "subroot", F.lit(built.root).alias("root"),
        F.sha2(manifest.siblings(F.col("path")).cast("binary"), 256).alias("proof_sha256"),
        manifest.fold(F.col("presented"), F.col("path")).alias("folded_root")
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
