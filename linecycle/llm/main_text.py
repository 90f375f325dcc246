"""Extract the main text of web pages using the line-block distribution algorithm of Chen Xin (2009).

After markup is stripped, an article is a run of long lines, while boilerplate is short lines among blank ones. The
total length of a sliding window of lines therefore rises sharply at the article's start and drops to zero at its end.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from linecycle.llm.batches import Fields, computed
from linecycle.llm.markup import parse_page_lines


@dataclass(frozen=True)
class LineBlockConfig:
    """A region is dense if ``window`` consecutive lines reach ``surge`` characters, or the page maximum if lower.

    A dense region is kept if its text length is at least ``min_share`` of the longest region's.
    """

    window: int = 3
    surge: int = 80
    min_share: float = 0.4

    def __post_init__(self) -> None:
        if self.window < 1 or self.surge < 1 or not 0 <= self.min_share <= 1:
            raise ValueError(
                "the window and the surge must be at least 1, and the share from 0 to 1"
            )


def extract_main_text(
    pages: DataFrame, blocks: LineBlockConfig = LineBlockConfig(), html: str = "html"
) -> DataFrame:
    """Add each page's main content as ``text``, stripped of boilerplate, scripts, markup and comments.

    Character references are decoded, whitespace within a block is collapsed to one space, and the trimmed blocks are
    joined with newlines in page order. The text is empty if the page is null or has no main content. Malformed markup
    is parsed on a best-effort basis and never raises. No shuffle is required.
    """
    return pages.withColumns(
        computed(partial(_extract_batch, blocks), "text string", html)
    )


def extract_page_text(page: str, blocks: LineBlockConfig = LineBlockConfig()) -> str:
    """Extract the main text of one page, searching only its ``article`` or ``main`` elements if they contain text."""
    lines = parse_page_lines(page, article_gap=blocks.window)
    max_priority = max((line.standing for line in lines), default=0)
    lengths = [len(line.text) if line.standing == max_priority else 0 for line in lines]
    regions = list(find_dense_regions(lengths, blocks))
    min_length = blocks.min_share * max(
        (sum(lengths[region]) for region in regions), default=0
    )
    content_regions = [
        region for region in regions if sum(lengths[region]) >= min_length
    ]
    return "\n".join(
        line.text
        for region in content_regions
        for line, length in zip(lines[region], lengths[region])
        if length
    )


def find_dense_regions(
    lengths: Sequence[int], blocks: LineBlockConfig
) -> Iterator[slice]:
    """Yield a slice per dense region. Each starts where the window sum becomes nonzero, so titles are included."""
    window_sums = [
        sum(lengths[index : index + blocks.window]) for index in range(len(lengths) + 1)
    ]
    threshold = min(blocks.surge, max(window_sums))
    start, reached_threshold = 0, False
    for index, total in enumerate(window_sums):
        if total:
            reached_threshold |= total >= threshold
            continue
        if reached_threshold:
            yield slice(start, index)
        start, reached_threshold = index + 1, False


def _extract_batch(blocks: LineBlockConfig, pages: pa.Array) -> Fields:
    return {"text": [extract_page_text(page, blocks) for page in pages.to_pylist()]}
