"""From raw documents to packed training sequences, in five stages that each write their result.

``run`` applies the stages in order. Every stage reads the table that the one before it wrote, so a failed
run can be taken up again at any of them, and no stage's work is repeated for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm import contamination, packing, quality, setjoin, substrings
from pitwall.llm.tables import read_table, stored
from pitwall.llm.tokens import tokenizer_folder

#: Documents with a lower probability of good quality are rejected.
LEAST_QUALITY = 0.3


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on ``labels``, doesn't reject."""
    network = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(network, F.col("text")) >= LEAST_QUALITY)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its 5-word shingles: the one with the smallest id.

    Texts without words are like no other and stay. A row that is repeated as a whole stays once.
    """
    groups = setjoin.similar_groups(docs, width=5, percent=80)
    kept = groups.where("row_key = component_key").select("row_key").distinct()
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    return rows.join(kept, "row_key", "left_semi").dropDuplicates(["row_key"]).select("row.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the strings of 100 bytes that occur before; what is cut of a character goes too."""
    cut = substrings.without_repeats(docs)
    text = F.when(F.size("cut.spans") > 0, substrings.whole_characters("cut.kept")).otherwise(F.col("row.text"))
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return cut.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no item of ``benchmark`` is found."""
    found = contamination.contaminated(docs, read_table(spark, sf_dir, "benchmark")).select("text_hash").distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_hash"], "left_anti")


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces with their places in sequences of 2048 tokens."""
    return packing.packed(docs, tokenizer_folder())


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", one_of_each_group),
    ("suffix-array dedup", without_repeated_passages),
    ("benchmark decontamination", without_benchmark),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
