"""Test the corpus pipeline, running each stage on the previous stage's output."""

from collections import Counter

import pyarrow.parquet as pq
from pyspark import TaskContext

import corpus_pipeline
from shopstrata.llm.corpus import stored
from tests.llm.corpus import COLUMNS, EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import to_arrow_table, assert_rows

LABELS = "doc_id bigint, quality int, toxic int"


def test_stage_outputs_are_correct_when_every_task_is_retried(spark, tmp_path):
    def fail_first_attempt_after_output(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost")

    clean_rows = [(n, generate_text(n, 200), "en", "abc"[n % 3]) for n in range(30)]
    texts_to_drop = {
        100: generate_text(100).upper(),
        101: generate_text(1, 200).replace(" ", "\n", 1),
    }
    texts_to_drop[102] = f"{generate_text(2, 200)} tane"
    rows = [
        *clean_rows,
        *((n, text, "en", "a") for n, text in texts_to_drop.items()),
        *EDGE_CASE_ROWS,
    ]
    labels = [{"doc_id": n, "quality": 1} for n in range(20)]
    pq.write_table(to_arrow_table(LABELS, [*labels, {}]), tmp_path / "labels.parquet")

    docs_df, id_counts = make_documents(spark, *rows), {}
    input_rows = set(docs_df.collect())
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        assert set(docs_df.collect()) <= input_rows
        flaky_df = docs_df.mapInArrow(
            fail_first_attempt_after_output, docs_df.schema.toNullable()
        )
        docs_df = stored(stage(spark, flaky_df, str(tmp_path)))
        id_counts[name] = Counter(
            row.doc_id for row in docs_df.collect() if not row.asDict().get("piece")
        )

    assert {-1, -2, 100}.isdisjoint(id_counts["quality"])
    assert {*range(30), -6, None} <= set(id_counts["quality"])
    assert id_counts["quality"] - id_counts["exact_dedup"] == {101: 1, -8: 1}
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == {102: 1}
    assert id_counts["mixing"][0] == 3
    assert id_counts["packing"] == id_counts["mixing"]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    for table, schema in {"documents": COLUMNS, "labels": LABELS}.items():
        pq.write_table(to_arrow_table(schema, []), tmp_path / f"{table}.parquet")
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)))
