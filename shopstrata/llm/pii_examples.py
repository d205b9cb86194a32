"""Synthetic training data to bootstrap the PII tagger on a corpus with no labelled spans.

Generated values are inserted between words from the corpus, so the tagger learns what its ordinary
text looks like. The values include formats that the regex patterns miss, and hard negatives such as
dates and version numbers that must not be tagged. Hand-labelled rows can be appended to the output.
"""

import random
import re
import string
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstrata.llm.batches import map_batches
from shopstrata.llm.corpus import bounded_sample, select_clean_texts
from shopstrata.llm.pii import SPANS_TYPE

NUM_EXAMPLES = 3000

# Maximum number of documents sampled for context words, and of characters used from each.
CONTEXT_DOCUMENTS = 500
CONTEXT_CHARACTERS = 600

# Placeholders: D is a digit, N a number up to 255, H a group of hex digits and W a word.
PII_TEMPLATES = {
    "email": (
        *("W@W.com", "W.W@W.org", "W.DD@WD.W.com", "W_WD@W.co.uk", "W+W@W-W.de"),
        *(
            "W [at] W [dot] com",
            "W.W(at)W.org",
            "W(at)W(dot)net",
            "W[at]W.de",
            "W @ W.com",
        ),
    ),
    "ip": (
        "N.N.N.N",
        "N[.]N[.]N[.]N",
        "H:H:H:H:H:H:H:H",
        "2001:db8::H:H",
        "fe80::H:H:H:H",
    ),
    "card": (
        *("DDDDDDDDDDDDDDDD", "DDDDDDDDDDDDDDD", "DDDD DDDDDD DDDDD"),
        *("DDDD DDDD DDDD DDDD", "DDDD-DDDD-DDDD-DDDD", "DDDD.DDDD.DDDD.DDDD"),
    ),
    "phone": (
        *("+D (DDD) DDD-DDDD", "+DD DD DDDD DDDD", "+DDDDDDDDDDD", "+DD DDD/DDDDDDD"),
        *(
            "(DDD) DDD-DDDD",
            "DDD-DDD-DDDD",
            "DDD.DDD.DDDD",
            "0D DD DD DD DD",
            "0DDD/DDDDDDD",
        ),
    ),
}
HARD_NEGATIVE_TEMPLATES = (
    *(
        "D",
        "N",
        "DDDD",
        "DDDDD",
        "DDDDDDDDDD",
        "D.D",
        "D.D.",
        "D.N.D",
        "vD.D.D",
        "N%",
        "$N.DD",
    ),
    *(
        "DDDD-DD-DD",
        "DD.DD.DDDD",
        "DD/DD/DDDD",
        "DD:DD",
        "DD:DD:DD",
        "DDDD-DD-DD DD:DD:DD",
    ),
    *(
        "N,DDD,DDD",
        "N.DDD.DDD",
        "DDDD-DDDD",
        "(DDDD)",
        "[N]",
        "N N N N N",
        "978-D-DD-DDDDDD-D",
    ),
    *(
        "W.com",
        "https://W.W.org/W",
        "@W",
        "W(W)",
        "W [W]",
        "W::W",
        "W_W.W",
        "W-W",
        "WDD",
        "W at W",
    ),
    *('W = "HHHHHHHHHH"', "W=HHHH", "HHHHH", "HH-H-H-H-HHH"),
)


def generate_synthetic_examples(
    docs: DataFrame, num_examples: int = NUM_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate about `num_examples` rows of `text` and `spans`, or none if `docs` is empty."""
    excerpts = select_clean_texts(docs).withColumn(
        "text", F.left("text", F.lit(CONTEXT_CHARACTERS))
    )
    contexts = bounded_sample(excerpts, "doc_id", CONTEXT_DOCUMENTS)
    rows_per_doc = max(1, num_examples // max(1, min(docs.count(), CONTEXT_DOCUMENTS)))

    def generate_batch(batch: pa.RecordBatch) -> Iterator[tuple]:
        for row in batch.to_pylist():
            rng = random.Random(f"{seed} {row['doc_id']}")
            # Drop words containing a digit or @, since they could be real, unlabelled PII.
            words = [
                word for word in row["text"].split() if not re.search(r"[\d@]", word)
            ]
            yield tuple(
                zip(
                    *(_generate_example(words, rng) for _ in range(rows_per_doc)),
                    strict=True,
                )
            )

    return map_batches(contexts, generate_batch, f"text string, spans {SPANS_TYPE}")


def _generate_example(words: list[str], rng: random.Random) -> tuple[str, list[tuple]]:
    def sample_context() -> str:
        start = rng.randrange(len(words) + 1)
        return "".join(f"{word} " for word in words[start : start + rng.randrange(5)])

    text, spans = sample_context(), []
    for _ in range(rng.choice((1, 1, 2))):
        kind = rng.choice([*PII_TEMPLATES, None, None, None])
        template = rng.choice(PII_TEMPLATES.get(kind, HARD_NEGATIVE_TEMPLATES))
        value = re.sub(
            "[DNHW]", lambda match: _fill_placeholder(match[0], rng), template
        )
        if kind:
            spans.append((kind, len(text), len(text) + len(value)))
        suffix = rng.choice(
            ["", "", "", ".", ",", rng.choice("!#$%&*?;") * rng.randint(1, 3)]
        )
        text += f"{value}{suffix} {sample_context()}"
    return text, spans


def _fill_placeholder(placeholder: str, rng: random.Random) -> str:
    if placeholder == "W":
        return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 11)))
    if placeholder == "H":
        return f"{rng.randrange(2**16):x}"
    return str(rng.randrange(10 if placeholder == "D" else rng.choice((10, 256, 256))))
