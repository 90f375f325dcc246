"""Tests that token counts match the lengths of the tokenizer's encodings."""

import json
import os
import random
import sys
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from linecycle.llm import token_counts
from linecycle.llm.queries import TOKENIZER_FILE, document_tokens
from linecycle.llm.token_counts import count_tokens, load_verified_vocabulary
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    generate_words,
    read_records,
)
from tests.support.results import collect_sorted_rows

# Synthetic edge cases for normalisation, pre-tokenization and BPE merges.
FRAGMENTS = (
    *"the The THE 's 'LL don't 12 3.5 ... ΟΔΟΣ İ ß ǅ e\u0301 \u0301 각 \u1100\u1161 中文 😀 👩‍🔬 \x00 \ufeff".split(
        " "
    ),
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|endoftext", "</w>"),
    *(
        " ",
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\u2028",
        "\x1c",
        "\x85",
        "\u180e",
    ),
)


def get_tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def get_encoded_lengths(path: str, texts: list[str | None]) -> list[int]:
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [len(encoding) for encoding in encodings]


@pytest.fixture
def task(frame, monkeypatch):
    """Simulate a Spark task in-process: ``task(path)`` returns a token counter for successive batches of texts."""

    def make_counter(path):
        counters = []
        monkeypatch.setattr(
            token_counts, "computed", lambda counter, *_: counters.append(counter) or {}
        )
        count_tokens(frame(DOCUMENTS_SCHEMA), load_verified_vocabulary(path))
        return lambda texts: list(counters[0](pa.array(texts, pa.string()))["n_tokens"])

    return make_counter


def test_query_matches_tokenizer(spark, sample):
    documents = read_records(sample, "documents")
    lengths = get_encoded_lengths(
        get_tokenizer_path(), [row["text"] for row in documents]
    )
    expected = [
        (row["doc_id"], len(row["text"].encode()), n, n > 2048)
        for row, n in zip(documents, lengths)
    ]
    assert collect_sorted_rows(document_tokens(spark, sample)) == sorted(expected)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_handles_edge_case_null_and_long_texts(frame, name):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(5000)]
    texts += [
        None,
        "",
        "ab" * 50_000,
        " " * 100_000,
        " ".join(generate_words(1, 60_000)),
    ]
    actual = collect_by_id(
        count_tokens(
            frame(DOCUMENTS_SCHEMA, *enumerate(texts)),
            load_verified_vocabulary(get_tokenizer_path(name)),
        )
    )
    assert [
        actual[doc_id]["n_tokens"] for doc_id in range(len(texts))
    ] == get_encoded_lengths(get_tokenizer_path(name), texts)


def test_regular_words_are_not_pre_tokenized_individually(task, monkeypatch):
    count = task(get_tokenizer_path())
    pre_tokenize = token_counts._pre_tokens
    calls = []
    monkeypatch.setattr(
        token_counts,
        "_pre_tokens",
        lambda *args: calls.append(args) or pre_tokenize(*args),
    )
    texts = [
        f"{word.title()}'s ({word}-7),\n{word}."
        for word in generate_words(2, 2000, "abcdéñßжλ中")
    ]
    assert count(texts) == get_encoded_lengths(get_tokenizer_path(), texts)
    assert len(calls) <= len(set("".join(texts)))


def test_counts_match_tokenizer_for_all_assigned_characters(task):
    characters = [chr(code) for code in range(sys.maxunicode + 1)]
    assigned = [
        character
        for character in characters
        if unicodedata.category(character) not in ("Cn", "Co", "Cs")
    ]
    texts = [
        f"{character}'S{character}e{character}.{character}1" for character in assigned
    ]
    assert task(get_tokenizer_path())(texts) == get_encoded_lengths(
        get_tokenizer_path(), texts
    )


def test_handles_chunks_without_regular_words_and_cache_eviction(task, monkeypatch):
    monkeypatch.setattr(token_counts, "_REMEMBERED_PRE_TOKENS", 5)
    monkeypatch.setattr(token_counts, "_WORDS_AT_ONCE", 7)
    count = task(get_tokenizer_path())
    # Synthetic inputs: a special token, a combining accent, a letter that lowercases to two code points,
    # and a Unicode noncharacter.
    irregular = ["<|endoftext|>", "e\u0301 İ \U0010ffff"]
    for texts in (
        ["", " \n"],
        irregular,
        generate_words(3, 20),
        irregular + generate_words(3, 20),
    ):
        assert count(texts) == get_encoded_lengths(get_tokenizer_path(), texts)


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: setattr(tokenizer, "normalizer", normalizers.NFKC()),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
        lambda tokenizer: tokenizer.add_special_tokens(["[end of turn]"]),
        lambda tokenizer: tokenizer.add_special_tokens(["[#é-&~]"]),
    ],
)
def test_respects_custom_tokenizer_config(task, tmp_path, change):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    path = str(tmp_path / "changed.json")
    change(tokenizer)
    tokenizer.save(path)
    texts = ["The ﬁrst CAT's 2024 toys[end of turn] or[#é-&~]not"]
    assert task(path)(texts) == get_encoded_lengths(path, texts)


def test_vocabulary_entry_unreachable_by_merges_is_not_counted_as_one_token(
    frame, tmp_path
):
    token_ids = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "ab", "bc", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(token_ids, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "tiny.json"))
    vocabulary = load_verified_vocabulary(tmp_path / "tiny.json")
    assert vocabulary.whole_tokens == token_ids.keys() - {"abc"}
    assert (
        collect_by_id(count_tokens(frame(DOCUMENTS_SCHEMA, (1, "abc ab")), vocabulary))[
            1
        ]["n_tokens"]
        == 3
    )


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "unsplit.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="white space"):
        load_verified_vocabulary(tmp_path / "unsplit.json")


def test_handles_duplicate_rows_column_collisions_and_empty_input(frame):
    vocabulary = load_verified_vocabulary(get_tokenizer_path())
    documents = frame(
        f"{DOCUMENTS_SCHEMA}, n_tokens string", *[(None, "the cat", "mine")] * 2
    )
    assert (
        collect_sorted_rows(count_tokens(documents, vocabulary))
        == [(None, "the cat", 2)] * 2
    )
    assert collect_sorted_rows(count_tokens(frame(DOCUMENTS_SCHEMA), vocabulary)) == []
