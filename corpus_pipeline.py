"""Corpus pipeline: filter, deduplicate, mix and pack raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shopstrata.llm.corpus import read_table, stored
from shopstrata.llm.exact_dedup import drop_exact_duplicates
from shopstrata.llm.mixing import mix_documents
from shopstrata.llm.near_dedup import drop_near_duplicates
from shopstrata.llm.packing import pack_documents
from shopstrata.llm.quality import drop_low_quality
from shopstrata.llm.queries import SOURCE_WEIGHTS, TOKENIZER, trusted_ids
from shopstrata.llm.tokenizer import resolve_tokenizer_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null or empty text, or unusually high perplexity for their language."""
    return drop_low_quality(docs, trusted_ids(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep each cluster's smallest id."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each whole document 0 to 3 times to match the source weights, preserving its id."""
    return mix_documents(docs, SOURCE_WEIGHTS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of every document, including repeats, into 2,048-token sequences."""
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
