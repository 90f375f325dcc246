"""Tests for the array helpers shared by the operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from linecycle.llm.batches import CHUNK_BYTES, CHUNK_ROWS, computed
from linecycle.llm.corpus import truncate_words, word_count
from linecycle.llm.words import RollingHash, Words, splitmix64
from tests.llm.support import DOCUMENTS_SCHEMA, words_of
from tests.support.results import collect_sorted_rows


@given(
    st.lists(
        st.text(alphabet="abÉ \t\n\v\f\r\x1c\x00\u00a0\u2028", max_size=30), max_size=6
    )
)
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    flat_words = words.vocabulary.take(words.ids).to_pylist()
    assert [
        flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == list(map(words_of, texts))


@given(st.lists(st.integers(0, 2), min_size=4, max_size=40), st.integers(1, 4))
def test_rolling_hashes_match_iff_ngrams_are_equal(values, length):
    starts = np.arange(len(values) - length + 1)
    hashes = RollingHash(splitmix64(np.array(values))).of(starts, length).tolist()
    ngrams = [tuple(values[start : start + length]) for start in starts]
    assert len(set(hashes)) == len(set(ngrams)) == len(set(zip(hashes, ngrams)))


def test_chunks_respect_size_limits_without_splitting_texts(frame):
    def measure_chunk(texts):
        sizes = pc.binary_length(texts)
        return {
            "own": sizes,
            "rows": [len(texts)] * len(texts),
            "bytes": [pc.sum(sizes).as_py()] * len(texts),
        }

    sizes = [0] * 2500 + [CHUNK_BYTES // 3] * 7 + [2 * CHUNK_BYTES, 5]
    documents = frame(
        DOCUMENTS_SCHEMA, *[(size, "x" * size or None) for size in sizes]
    ).coalesce(1)
    actual = collect_sorted_rows(
        documents.withColumns(
            computed(measure_chunk, "own long, rows long, bytes long", "text")
        ).drop("text")
    )
    assert [(size, text_bytes) for size, text_bytes, _, _ in actual] == [
        (size, size) for size in sorted(sizes)
    ]
    assert all(
        chunk_rows <= CHUNK_ROWS and (chunk_rows == 1 or chunk_bytes <= CHUNK_BYTES)
        for _, _, chunk_rows, chunk_bytes in actual
    )


def test_counts_and_truncates_words(frame):
    documents = frame(DOCUMENTS_SCHEMA, (1, " one\n\ttwo\u00a0too  three "), (2, None))
    result_df = documents.select(word_count("text"), truncate_words("text", lit(2)))
    assert collect_sorted_rows(result_df) == [(0, ""), (3, " one\n\ttwo\u00a0too")]
