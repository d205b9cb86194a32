"""Small test corpora. All texts are synthetic, including the malformed ones."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

COLUMNS = "doc_id bigint, text string, lang string, source string"

# Column names that the operators also use, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    """bits bucket component copies copy count document draw fingerprint gram has_letter
    keep_id kept left length limit offset perplexity place place_in_key row score serial shard size
    spans text_sha256 toxic trusted wanted_id""".split()
)


def generate_text(
    seed: object, num_words: int = 60, syllables: str = "ta ne ri so lu mi ka do pe"
) -> str:
    rng = Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = (
    (-1, None, None, None),
    (-2, "", "en", "a"),
    (-3, " \t\r\n\x0b\x0c", "en", None),
    (-4, "One", None, "a"),
    (-5, "\x00 𠮷田 é é İ ǅ J̌ <|endoftext|> <|ENDOFTEXT|> 1,000.5?!", "en", ""),
    (-6, generate_text("long", 120_000), "en", "b"),
    (-7, "a" * 50_000 + "1" * 50_000, "en", "b"),
    *[(-8, generate_text("repeated"), "en", "a")] * 2,
    (None, generate_text("no id"), "en", "a"),
)


def make_documents(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Create a multi-partition DataFrame from null-padded rows, adding CONFLICTING_COLUMNS."""
    df = frame(spark, COLUMNS, *((*row, None, None)[:4] for row in rows))
    return df.repartition(3).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


def collect_by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
