"""Jobs: each reads the tables of a data folder and applies one operator to all their rows."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.llm import (
    chat_format,
    compression_classifier,
    hard_negatives,
    license_scan,
    maxent_lm,
    ngram_join,
    piece_sampling,
    prefix_trie,
    quality_rules,
    repeated_text,
    source_mixing,
    topk_search,
    url_filter,
)
from botwatch.session import table_path


def quality_rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements and failed rules of every document, with the verdicts of two policies."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    rows = quality_rules.ledger(docs)
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       "n_repeat_words", (~quality_rules.passes("base")).alias("base_failed"),
                       quality_rules.passes("v2").alias("kept"), "n_lines", "n_capitals",
                       "failed_rules")


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones.

    Rows whose id has a CRC-32 remainder of 1 by 3 are held out to measure
    the score and never teach it.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels")).select("doc_id", "quality")
    held_out = maxent_lm.by_remainder(F.col("doc_id"), 3, 1)
    model = compression_classifier.train(docs, labels.where(~held_out))
    scores = compression_classifier.score(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best other vectors for every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return topk_search.search(vectors, F.col("vec_id") % 20 == 0, k=20)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and digest what reads back from them."""
    turns = conversations.select("conv_id", "turn", "role",
                                 chat_format.text_part(F.col("text")).alias("parts"))
    return chat_format.digest_conversations(chat_format.format_turns(turns))


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sampled segmentation of every document into vocabulary pieces.

    ``lossless`` says whether the pieces, decoded again, give the whole text.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    vocabulary = piece_sampling.read_vocabulary()
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    marked = docs.select("text", F.struct("doc_id", digest.alias("digest")).alias("document"))
    pieces = piece_sampling.encode(marked, vocabulary, F.col("document.doc_id"), id_col="document")
    back = piece_sampling.decode(pieces.select(F.struct("*").alias("row"), "piece_ids"), vocabulary,
                                 id_col="row")
    same = F.sha2(F.col("text").cast("binary"), 256) == F.col("row.document.digest")
    return back.select("row.document.doc_id", "row.n_pieces", "row.piece_ids", same.alias("lossless"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a mixture that favours small sources."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "source")
    return source_mixing.mix(docs).select("row.*", "block", "slot", "place", "weight")


def file_licenses(files: DataFrame) -> DataFrame:
    """License of every file (doc_id, path, text), its own or inherited from a folder above."""
    return license_scan.scan(files).select("row.doc_id", "row.path", "own_license", "score",
                                           "license", "inherited_from")


def repeated_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when strings of 200 bytes found elsewhere too are removed."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return repeated_text.report(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans",
                                             "kept_sha256")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates and number of similar documents, for every document."""
    return ngram_join.near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and model score of every document; one in seven is held out of the training."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    held_out = maxent_lm.by_remainder(F.col("doc_id"), 7, 2)
    model = maxent_lm.train(docs.where(~held_out))
    return maxent_lm.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
        "score")


# What may be crawled whatever the list says, and what may not.
CRAWL_RULES = (
    url_filter.Rule("allow", "org"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def page_verdicts(pages: DataFrame, listed: DataFrame) -> DataFrame:
    """Whether each page's URL may be used, by the crawl rules and a list of blocked URLs."""
    judged = url_filter.judge(pages.select("page_id", "url"), listed, CRAWL_RULES)
    return judged.select("row.page_id", "host", "path", "rule", "verdict")


def hard_negative_pairs(vectors: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector and each of its five best positives."""
    return hard_negatives.mine(vectors, F.col("vec_id") % 100 == 0)


def _member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's members in ascending order, joined by commas.

    A digest reads its members in turn; they pass through sorted, and none is kept.
    """
    keys = ["depth", "conv_id"]

    def run(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for *name, member in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if name != node:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = name, hashlib.sha256(str(member).encode())
                else:
                    digest.update(f",{member}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names)
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*node, digest.hexdigest())], names)

    names = [*keys, "ends_sha256"]
    return ends.repartition(*keys).sortWithinPartitions(*keys, "member").mapInArrow(
        run, "depth bigint, conv_id bigint, ends_sha256 string")


def conversation_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The prefix trie of conversations, with a digest of those that end at each node."""
    nodes, ends = prefix_trie.trie(turns, conversations)
    return nodes.join(_member_digests(ends), ["depth", "conv_id"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
