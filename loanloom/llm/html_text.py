"""Extract the main text of web pages using line-block text density.

A page is converted to a list of lines: one per text block, plus blank lines at box boundaries. A line's weight is
its text length, or zero if it is mostly links or looks like boilerplate. Density is the sum of the weights over a
sliding window of lines. It rises sharply where an article begins and drops to zero where it ends, and every line
in between is kept regardless of its markup.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import to_column
from loanloom.llm.html_blocks import Block, Box, BoilerplateLikelihood, Page, parse_html
from loanloom.workers import configure_worker_pythonpath

# A box with at most this many blocks may be just an article header, with the body following it.
_TITLE_AND_LEAD = 2
# Weight multiplier for text under a title or in an article element when scoring candidate articles.
_MARKED_BONUS = 2

_BYLINE = re.compile(r".{0,40}[^.!?。]")
_COMMENTS_HEADING = re.compile(
    r"(?i)(\d+ |readers?'? )?comments?( \(\d+\))?:?|\d+ re(plies|sponses)|leave a \w+"
)


@dataclass(frozen=True)
class LineBlockRule:
    """Text density settings for main text extraction.

    Weights are summed over ``window_lines`` lines. The content threshold is ``surge_chars``, or the page's peak
    density if that is lower.
    """

    window_lines: int = 3
    surge_chars: int = 80


class ArticleSpan(NamedTuple):
    """The block range ``[first, end)`` inside an article element or under a title.

    ``is_boxed`` is true if the markup defines where the span ends, and false if it just runs to the end of the page.
    """

    first: int
    end: int
    is_boxed: bool


class Line(NamedTuple):
    """A text block or blank line, with its weight in characters and its article span, if any."""

    text: str = ""
    weight: int = 0
    story: ArticleSpan | None = None


def extract_main_text(
    pages: DataFrame,
    rule: LineBlockRule = LineBlockRule(),
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Add each page's ``main_text`` as ``text_col``, replacing any existing column of that name.

    Rows are processed independently and never truncated. Duplicate rows are preserved and empty input stays empty.
    Null or empty markup produces an empty string, and invalid UTF-8 bytes become the replacement character.
    """
    configure_worker_pythonpath(pages.sparkSession)

    @F.arrow_udf("string")
    def extract_page_text(markup: pa.Array) -> pa.Array:
        return pa.array(
            (main_text(page.as_py() or "", rule) for page in markup), pa.string()
        )

    return pages.withColumn(
        text_col,
        extract_page_text(F.make_valid_utf8(to_column(html_col).cast("string"))),
    )


def main_text(markup: str, rule: LineBlockRule = LineBlockRule()) -> str:
    """Return the article's blocks in page order, one per line, with HTML entities decoded and whitespace collapsed."""
    lines = build_lines(parse_html(markup), rule)
    return "\n".join(
        line.text for run in content_stretches(lines, rule) for line in run if line.text
    )


def content_stretches(
    lines: Sequence[Line], rule: LineBlockRule
) -> list[Sequence[Line]]:
    """Select the dense runs of lines that make up the main article.

    Without titles or article elements, all runs that reach the density threshold are kept. Otherwise the article
    with the most text is selected, including the short runs under its title and between its dense runs, so that an
    ad or an image does not truncate it.
    """
    runs_by_article = defaultdict(list)
    for run, peak in _find_dense_runs(lines, rule.window_lines):
        runs_by_article[run[0].story].append((run, peak))

    def select_runs(article: ArticleSpan | None) -> list[Sequence[Line]]:
        article_runs = runs_by_article[article]
        threshold = min(rule.surge_chars, max(peak for _, peak in article_runs))
        last_index = max(
            i
            for i, (_, peak) in enumerate(article_runs)
            if peak >= threshold or (article and article.is_boxed)
        )
        return [
            run
            for run, peak in article_runs[: last_index + 1]
            if peak >= threshold or article
        ]

    def score_runs(runs: list[Sequence[Line]]) -> int:
        return sum(
            line.weight * (_MARKED_BONUS if line.story else 1)
            for run in runs
            for line in run
        )

    return max(map(select_runs, runs_by_article), key=score_runs, default=[])


def build_lines(page: Page, rule: LineBlockRule) -> list[Line]:
    """Convert a page's blocks to weighted lines.

    Each box is padded with one blank line per side, or two if it directly contains several blocks. No padding follows
    a heading. Boilerplate and articles are separated from adjacent content by a full window of blank lines.
    """
    boilerplate_flags = _flag_boilerplate_blocks(page, rule)
    blank_counts = [0] * (len(page.blocks) + 1)
    for box in page.boxes:
        for boundary in (box.first, box.end):
            blank_counts[boundary] += (
                0 if page.blocks[boundary - 1].heading else 1 + (box.n_own > 1)
            )
    lines, prev_state = [], None
    for block, n_blanks, is_boilerplate, article in zip(
        page.blocks,
        blank_counts,
        boilerplate_flags,
        _assign_articles(page.blocks, boilerplate_flags),
    ):
        lines += [Line()] * (
            min(n_blanks, rule.window_lines)
            if (is_boilerplate, article) == prev_state
            else rule.window_lines
        )
        lines.append(
            Line(
                block.text,
                0 if is_boilerplate or block.is_links else len(block.text),
                article,
            )
        )
        prev_state = (is_boilerplate, article)
    return lines


def _find_dense_runs(
    lines: Sequence[Line], window_size: int
) -> Iterator[tuple[Sequence[Line], int]]:
    """Yield each run of lines where the rolling sum of ``window_size`` weights is positive, with its peak density."""
    weights = [line.weight for line in lines]
    rolling_sums = [
        sum(weights[max(end - window_size, 0) : end])
        for end in range(1, len(lines) + window_size)
    ]
    start = 0
    for has_text, run in groupby(rolling_sums, bool):
        densities = list(run)
        if has_text:
            yield lines[start : start + len(densities) - (window_size - 1)], max(
                densities
            )
        start += len(densities)


def _flag_boilerplate_blocks(page: Page, rule: LineBlockRule) -> list[bool]:
    """Flag the blocks that look like boilerplate or reader comments.

    A box rated only ``LIKELY`` is treated as a page wrapper instead if it contains the first title or the main element,
    if it is a form with most of the page's paragraphs, or if the page has several paragraphs and no text outside it.
    """
    blocks, boxes = page
    certain_boilerplate = _propagate_to_descendants(
        boxes, {box for box in boxes if box.furniture is BoilerplateLikelihood.CERTAIN}
    )
    text_flags = [
        not (block.is_links or block.box in certain_boilerplate) for block in blocks
    ]
    cum_text_blocks = [0, *accumulate(text_flags)]
    cum_paragraphs = [
        0,
        *accumulate(
            is_text and len(block.text) >= rule.surge_chars
            for block, is_text in zip(blocks, text_flags)
        ),
    ]
    title_boxes = [
        block.box
        for block in blocks
        if block.heading == 1 and block.box not in certain_boilerplate
    ]
    wrappers = set()
    for box in title_boxes[:1] + [box for box in boxes if box.tag == "main"][:1]:
        while box:
            wrappers.add(box)
            box = box.parent

    def wraps_page(box: Box) -> bool:
        n_paragraphs = cum_paragraphs[box.end] - cum_paragraphs[box.first]
        has_all_text = (
            cum_text_blocks[box.end] - cum_text_blocks[box.first] == cum_text_blocks[-1]
        )
        return box in wrappers or (
            n_paragraphs > 1
            and (
                has_all_text
                or (box.tag == "form" and 2 * n_paragraphs > cum_paragraphs[-1])
            )
        )

    boilerplate_boxes = _propagate_to_descendants(
        boxes,
        certain_boilerplate
        | {box for box in boxes if box.furniture and not wraps_page(box)},
    )
    depth_deltas = [0] * (len(blocks) + 1)
    for start, end in _find_comment_threads(page, cum_paragraphs):
        depth_deltas[start] += 1
        depth_deltas[end] -= 1
    return [
        block.box in boilerplate_boxes or depth > 0
        for block, depth in zip(blocks, accumulate(depth_deltas))
    ]


def _propagate_to_descendants(boxes: Sequence[Box], flagged: set[Box]) -> set[Box]:
    for box in boxes:
        if box.parent in flagged:
            flagged.add(box)
    return flagged


def _find_comment_threads(
    page: Page, cum_paragraphs: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield the block ranges of reader comments that no class or id identifies. Comments must follow some paragraphs.

    A thread either starts at a comments heading or is a series of small sibling boxes after a container's last direct
    paragraph. Each such box starts with a byline or, outside an article element, consists of a single block.
    """
    blocks, boxes = page
    for i, block in enumerate(blocks):
        if (
            block.heading > 1
            and cum_paragraphs[i]
            and _COMMENTS_HEADING.fullmatch(block.text)
        ):
            later_headings = (
                j
                for j in range(i + 1, block.box.end)
                if 0 < blocks[j].heading <= block.heading
            )
            if next(later_headings, None) is None:
                yield i, block.box.end

    children_by_parent = defaultdict(list)
    for box in boxes[1:]:
        children_by_parent[box.parent].append(box)
    for container in boxes:
        if container.n_own <= _TITLE_AND_LEAD + 1:
            continue
        children = children_by_parent[container]
        for siblings in (
            children,
            children_by_parent[children[-1]] if children else (),
        ):
            start, n_comments = container.end, 0
            for sibling in reversed(siblings):
                if sibling.end != start or not _is_comment(
                    sibling, blocks[sibling.first]
                ):
                    break
                start, n_comments = sibling.first, n_comments + 1
            if (
                n_comments > 1
                and cum_paragraphs[start] - cum_paragraphs[container.first] > 1
            ):
                yield start, container.end


def _is_comment(box: Box, first_block: Block) -> bool:
    if (
        box.tag not in ("div", "article")
        or box.furniture
        or 0 < first_block.heading < 4
    ):
        return False
    return (
        bool(_BYLINE.fullmatch(first_block.text))
        if box.end - box.first > 1
        else not box.article
    )


def _assign_articles(
    blocks: Sequence[Block], boilerplate_flags: Sequence[bool]
) -> list[ArticleSpan | None]:
    """Return the article span of each block, or ``None`` for blocks outside any article.

    An article includes a title that directly precedes it. Boxes that only have an article-like name, such as a lead
    and a body, are merged with their siblings into one article.
    """
    block_spans = []
    title_span = None
    spans_by_container = {}
    for i, (block, is_boilerplate) in enumerate(zip(blocks, boilerplate_flags)):
        title_span = title_span if title_span and i < title_span.end else None
        article_box = block.box.article
        container = article_box and (
            article_box if article_box.tag == "article" else article_box.parent
        )
        if container and container not in spans_by_container and not is_boilerplate:
            spans_by_container[container] = ArticleSpan(i, container.end, True)
            if title_span and not block.heading:
                is_near_title = i - title_span.first <= _TITLE_AND_LEAD
                if article_box.tag != "article" and (
                    title_span.is_boxed or not is_near_title
                ):
                    spans_by_container[container] = title_span
                elif is_near_title:
                    block_spans[title_span.first :] = [
                        spans_by_container[container]
                    ] * (i - title_span.first)
        elif block.heading == 1 and not (article_box or is_boilerplate):
            new_span = _get_title_span(i, block.box)
            title_span = (
                title_span
                if title_span and title_span[1:] == new_span[1:]
                else new_span
            )
        block_spans.append(spans_by_container.get(container, title_span))
    return block_spans


def _get_title_span(title_index: int, box: Box) -> ArticleSpan:
    """Return the span from a title to the end of the nearest enclosing box that is not just a header or section."""
    while box.parent and (
        box.tag in ("section", "header") or box.end - box.first <= _TITLE_AND_LEAD
    ):
        box = box.parent
    return ArticleSpan(title_index, box.end, box.tag not in ("", "body"))
