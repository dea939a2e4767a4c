"""From raw documents to training pieces, in five stages.

Every stage takes (spark, docs, data_dir) and works on all documents that the
stage before it kept; ``run`` writes each result to the shared folder and
reads it back, so a lost executor repeats one stage's tasks at most.  All
stages but the last return the columns of the documents.  From the mixture on,
``slot`` and ``place`` say where a document stands: sort by them to train.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.llm import ngram_join, piece_sampling, quality_rules, repeated_text, source_mixing
from botwatch.llm.tables import stored
from botwatch.session import table_path


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that fail the current quality policy."""
    return quality_rules.keep_passing(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return ngram_join.keep_one_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut text that other documents hold too; documents left without a character go."""
    return (repeated_text.without_repeats(docs)
            .withColumn("n_chars", F.char_length("text").cast("bigint")).where("n_chars > 0"))


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Order the documents so that sources follow their target weights throughout."""
    return source_mixing.mixed(docs)


def pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode every document as vocabulary pieces, with its place in the mixture."""
    placed = docs.select("text", F.struct("doc_id", "slot", "place").alias("document"))
    encoded = piece_sampling.encode(placed, piece_sampling.read_vocabulary(),
                                    key=F.col("document.doc_id"), id_col="document")
    return encoded.select("document.*", "n_pieces", "piece_ids")


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mixture", mixture),
    ("pieces", pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
