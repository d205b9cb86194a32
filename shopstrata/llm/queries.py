"""Run each training-data operator with production settings on a data directory's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstrata.llm.corpus import read_table
from shopstrata.llm.exact_dedup import find_exact_duplicates
from shopstrata.llm.language import LanguageModel
from shopstrata.llm.minhash import Similarity
from shopstrata.llm.mixing import plan_mix
from shopstrata.llm.near_dedup import find_near_duplicates
from shopstrata.llm.packing import CAPACITY, pack_documents
from shopstrata.llm.pii import PiiTagger, format_spans
from shopstrata.llm.pii_examples import generate_synthetic_examples
from shopstrata.llm.pii_patterns import PII_KINDS
from shopstrata.llm.quality import score_quality
from shopstrata.llm.search import PivotIndex, quantize
from shopstrata.llm.token_counts import count_tokens
from shopstrata.llm.tokenizer import resolve_tokenizer_path
from shopstrata.llm.toxicity import ToxicityModel

TOKENIZER = "word_bpe_49k.json"

# Mixing weights, assigned cyclically to the sources in order.
SOURCE_WEIGHTS = (5, 2, 1)

TOXICITY_THRESHOLD = 0.7


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, quantized to 1/64."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), 64).alias("vector")
    )
    return PivotIndex.build(vectors).search(
        vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the words taken from each document for a corpus-sized mix, capped at three epochs."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, at 80% similarity of two-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), Similarity(shingle_words=2)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each chunk's position."""
    return pack_documents(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(TOKENIZER)
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, of=3)
    model = ToxicityModel.train(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII per document, returning counts and a hash of pattern matches, plus all spans."""

    def count_matches(kind: str) -> Column:
        return F.size(
            F.filter("pattern_spans", lambda span: span["kind"] == kind)
        ).cast("bigint")

    docs = read_table(spark, data_dir, "documents")
    detections = PiiTagger.train(generate_synthetic_examples(docs)).find(docs)
    return detections.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in PII_KINDS),
        F.sha2(format_spans("pattern_spans"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization and mark which to keep."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score perplexity with a model trained on trusted documents and mark which to keep."""
    return score_quality(
        read_table(spark, data_dir, "documents"), trusted_ids(spark, data_dir)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = LanguageModel.train(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents longer than a training sequence."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(TOKENIZER)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CAPACITY)


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents with a quality label of 1."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold
