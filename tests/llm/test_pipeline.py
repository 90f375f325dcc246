"""Tests for each corpus pipeline stage, using synthetic documents with one defect each."""

from collections import Counter

import pytest
from pyspark import TaskContext

import corpus_pipeline
from linecycle.llm.corpus import TABLE_SCHEMAS, read_table
from linecycle.sources.folders import materialize
from tests.llm.support import generate_words, read_records, words_of
from tests.support.results import collect_sorted_rows

EXTENDED_DOCUMENTS_SCHEMA = (
    f"{TABLE_SCHEMAS['documents']}, key string, kept string, score string"
)


@pytest.fixture
def folder(frame, tmp_path):
    frame(
        TABLE_SCHEMAS["benchmark"], (1, " ".join(generate_words(99, 20)))
    ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_others(spark, frame, folder):
    texts = {doc_id: " ".join(generate_words(doc_id, 100)) for doc_id in range(10)}
    texts |= {
        10: " ".join(generate_words(10, 50_000)),
        None: " ".join(generate_words(11, 100)),
        20: None,
        21: "",
        22: "12 34 " * 30,
    }
    texts |= {
        30: "too short",
        31: "again and " * 50,
        40: texts[0],
        41: texts[1] + " more",
    }
    texts |= {
        50: " ".join(
            generate_words(50, 80)
            + generate_words(99, 20)[10:]
            + generate_words(99, 10)
        )
    }
    rows = [
        (*document, "xx", "ab"[i % 2], 0, "x", "y", "z")
        for i, document in enumerate(texts.items())
    ]
    rows += [
        rows[2],
        (12, " ".join(generate_words(12, 100)), None, None, None, None, None, None),
    ]

    docs, remaining = frame(EXTENDED_DOCUMENTS_SCHEMA, *rows), Counter(rows)
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [{20, 21, 22}, {30, 31}, {2, 40, 41}, {50}]
    ):
        docs = materialize(stage(spark, docs, folder))
        remaining -= Counter({row for row in rows if row[0] in dropped_ids})
        assert Counter(collect_sorted_rows(docs)) == remaining

    mixed = corpus_pipeline.mixed(spark, docs, folder).collect()
    text_by_id = {row[0]: row[1] for row in remaining}
    assert all(
        text_by_id[row.doc_id].startswith(row.text)
        and len(words_of(row.text)) == row.taken
        for row in mixed
    )
    assert sum(row.taken for row in mixed) == pytest.approx(
        1.5 * sum(len(words_of(t)) for t in text_by_id.values()), abs=2
    )
    assert max(Counter(row.doc_id for row in mixed).values()) == 2


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.without_benchmark_items, corpus_pipeline.mixed]
)
def test_stage_output_is_unchanged_by_task_retries(spark, sample, stage):
    if "," not in spark.sparkContext.master:
        pytest.skip("this session was started without retries")

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost by the test")

    docs = read_table(spark, sample, "documents")
    baseline_df, retried_df = (
        stage(spark, df, sample)
        for df in (docs, docs.mapInArrow(fail_first_attempt, docs.schema))
    )
    assert collect_sorted_rows(retried_df.drop("pieces")) == collect_sorted_rows(
        baseline_df.drop("pieces")
    )


def test_empty_corpus_returns_no_rows(spark, frame, folder):
    frame(TABLE_SCHEMAS["documents"]).write.parquet(f"{folder}/documents.parquet")
    assert collect_sorted_rows(corpus_pipeline.run(spark, folder)) == []


def test_pipeline_deduplicates_and_decontaminates_sample(spark, sample):
    text_by_id = {
        row["doc_id"]: row["text"] for row in read_records(sample, "documents")
    }
    texts = [
        text_by_id[doc_id]
        for (doc_id,) in collect_sorted_rows(
            corpus_pipeline.run(spark, sample).select("doc_id").distinct()
        )
    ]
    assert len(set(texts)) == len(texts) > 0.7 * len(text_by_id)
    assert not any(
        item["text"] in text
        for item in read_records(sample, "benchmark")
        for text in texts
    )
