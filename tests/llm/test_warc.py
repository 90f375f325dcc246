"""Tests for writing, normalising and reading WARC archives. The pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from linecycle.llm.corpus import TABLE_SCHEMAS
from linecycle.llm.queries import archived_pages
from linecycle.llm.statements import ARCHIVED_PAGES
from linecycle.llm.warc_files import normalise_archives, read_archives, read_index
from linecycle.llm.warc_records import list_captures, write_archives
from tests.support.results import assert_matches_sql, assert_rows, collect_sorted_rows


def build_warc_record(block: bytes, record_type: bytes = b"resource") -> bytes:
    header = (
        b"WARC/1.0\r\nwarc-type: %b\r\nNote: a\r\n b\r\nContent-Length: %d\r\n\r\n"
        % (record_type, len(block))
    )
    return header + block + b"\r\n\r\n"


def compute_length_and_digest(html: str) -> tuple[int, str]:
    return (
        len(html.encode()),
        base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
    )


def round_trip(pages, output_dir: Path, **options):
    write_archives(pages, str(output_dir / "streams"), datetime(2024, 3, 1), **options)
    normalise_archives(
        pages.sparkSession, str(output_dir / "streams"), str(output_dir / "indexed")
    )
    return read_archives(read_index(pages.sparkSession, str(output_dir / "indexed")))


def test_query_matches_reference_sql(spark, sample):
    assert_matches_sql(archived_pages(spark, sample), ARCHIVED_PAGES, sample)


def test_each_record_is_written_as_indexed_gzip_member(spark, tmp_path):
    records = [
        build_warc_record(b"about", b"warcinfo"),
        build_warc_record(b""),
        build_warc_record(build_warc_record(b"inner")),
        build_warc_record(bytes(range(256)) * 20_000),
    ]
    stream = b"".join(records)
    output_dir = tmp_path / "an odd+name 100%"
    (tmp_path / "one.warc.gz").write_bytes(
        gzip.compress(stream[:70]) + gzip.compress(stream[70:])
    )
    assert (
        normalise_archives(spark, str(tmp_path / "one.warc.gz"), str(output_dir))
        .first()
        .n_records
        == 4
    )

    (archive,) = [path.read_bytes() for path in output_dir.glob("*.warc.gz")]
    index = read_index(spark, str(output_dir))
    members = [
        archive[offset : offset + length]
        for offset, length in collect_sorted_rows(index.select("offset", "length"))
    ]
    assert (
        b"".join(members) == archive and list(map(gzip.decompress, members)) == records
    )
    (warcinfo,) = read_archives(index.filter("record_type = 'warcinfo'")).collect()
    assert (warcinfo.payload, warcinfo.headers["note"]) == (b"about", "a b")
    assert len(list(output_dir.iterdir())) == 2


def test_preserves_empty_sources_and_sources_with_same_filename(spark, tmp_path):
    for name, content in {
        "a": build_warc_record(b"x"),
        "b": build_warc_record(b"y") * 2,
        "c": b"",
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "crawl.warc.gz").write_bytes(gzip.compress(content))
    manifest = normalise_archives(
        spark, str(tmp_path / "*" / "*.gz"), str(tmp_path / "out")
    )
    assert collect_sorted_rows(manifest.select("n_records")) == [(0,), (1,), (2,)]
    records = read_archives(read_index(spark, str(tmp_path / "out")))
    assert collect_sorted_rows(records.select("payload")) == [(b"x",), (b"y",), (b"y",)]
    with pytest.raises(FileExistsError):
        normalise_archives(spark, str(tmp_path / "a"), str(tmp_path / "out"))


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(build_warc_record(b"abc"))[:-9],
        gzip.compress(build_warc_record(b"abc")[:-5]),
        gzip.compress(b"text"),
        build_warc_record(b"abc"),
    ],
    ids=["cut stream", "cut record", "no record", "no gzip"],
)
def test_corrupt_source_raises_and_commits_no_output(spark, tmp_path, content):
    (tmp_path / "bad.warc.gz").write_bytes(content)
    with pytest.raises(PythonException, match="bad.warc.gz is damaged"):
        normalise_archives(spark, str(tmp_path / "bad.warc.gz"), str(tmp_path / "out"))
    assert read_index(spark, str(tmp_path / "out")).isEmpty()


def test_handles_nulls_ties_record_injection_long_pages_and_column_collisions(
    frame, tmp_path
):
    injected_html = "é\x00\r\n\r\n" + build_warc_record(b"x").decode()
    long_html = "😀" * 10**6
    pages = [
        (3, "u3", injected_html),
        (2, "a b\r\nPage-ID: 9", injected_html),
        (None, "u", injected_html),
        (4, None, None),
        (5, "", ""),
    ]
    pages += [(6, "u6", long_html), (6, "u6", long_html)]
    records = round_trip(
        frame(
            f"{TABLE_SCHEMAS['pages']}, key int, first int",
            *[(*page, 0, 0) for page in pages],
        ),
        tmp_path,
    )
    assert_rows(
        list_captures(records),
        [
            (
                2,
                *compute_length_and_digest(injected_html),
                "response",
                None,
                "a%20b%0D%0APage-ID:%209",
            ),
            (3, *compute_length_and_digest(injected_html), "revisit", 2, "u3"),
            (None, *compute_length_and_digest(injected_html), "revisit", 2, "u"),
            (4, *compute_length_and_digest(""), "response", None, "about:blank"),
            (5, *compute_length_and_digest(""), "revisit", 4, "about:blank"),
            *[(6, *compute_length_and_digest(long_html), "response", None, "u6")] * 2,
        ],
    )
    assert_rows(
        records.select("payload"),
        [(b"",)] * 4 + [(injected_html.encode(),)] + [(long_html.encode(),)] * 2,
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(frame, tmp_path):
    pages = frame(
        TABLE_SCHEMAS["pages"],
        (1, "u", "a"),
        (2, "u", "a"),
        (3, "u", "é"),
        (4, "u", "é"),
    )
    captures = list_captures(round_trip(pages, tmp_path, min_revisit_bytes=2))
    assert collect_sorted_rows(captures.select("page_id", "refers_to")) == [
        (1, None),
        (2, None),
        (3, None),
        (4, 3),
    ]


def test_empty_input_returns_no_rows(frame, tmp_path):
    assert (
        collect_sorted_rows(
            list_captures(round_trip(frame(TABLE_SCHEMAS["pages"]), tmp_path))
        )
        == []
    )
