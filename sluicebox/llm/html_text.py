"""Main-text extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

1. Compute each line's text-to-tag ratio. Link text counts as markup, and boilerplate markers for
   menus, adverts and the like lower the ratio (see ``html_marks``).
   Layout tags are represented as empty lines between the text lines.
2. Smooth the series and split it into two clusters with a threshold.
3. Treat runs above the threshold (dense runs) as candidates. Expand the highest-scoring one into a
   region that covers the rest of its element and the neighbouring runs that continue its text.
4. Keep links and marked boilerplate inside that region only if they are dense.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame

from sluicebox.llm.html_lines import (
    HEADING_TAGS,
    LABEL_LENGTH,
    PROSE_TAGS,
    Element,
    Line,
    Page,
)
from sluicebox.llm.html_marks import compute_line_penalties
from sluicebox.llm.kernels import apply_text_kernel

# Gaussian kernel with a radius of three lines and a standard deviation of one line.
KERNEL = np.exp(-0.5 * np.arange(-3, 4) ** 2)
# Weights of prose and inline tags, relative to a layout tag.
PROSE_TAG, INLINE_TAG = 0.1, 0.02
# Number of lines, at two prose tags each, that are equivalent to one layout tag.
LAYOUT_LINES = round(1 / (2 * PROSE_TAG))
# Minimum consecutive links that count as a menu, which separates a site's name from the text below.
MENU_LINKS = 4
# Score multiplier for a run that starts with the headline, applied again if it is in an article.
ARTICLE_WEIGHT = 5
# A headline with at most this much text may be just the lead of a longer article.
OPENING_LENGTH = 400


def tag_ratio(line: Line) -> float:
    """Return non-link characters per tag. A headline, however short, counts as a full line."""
    if line.is_link:
        return 0.0
    tags = (
        2 * (PROSE_TAG if line.block.tag in PROSE_TAGS else 1)
        + INLINE_TAG * line.inline_tags
    )
    return (
        max(len(line.text) - line.link_length, LABEL_LENGTH * (line.block.tag == "h1"))
        / tags
    )


def smooth(ratios: np.ndarray) -> np.ndarray:
    """Apply Gaussian smoothing, normalising over the available neighbours at the edges."""
    total, weight = (
        np.convolve(values, KERNEL) for values in (ratios, np.ones(len(ratios)))
    )
    return (total / weight)[len(KERNEL) // 2 :][: len(ratios)]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum in the two-cluster split that minimises squared error.

    The lower centroid is fixed at 0 so that a page containing only prose is not split in two.
    """
    ordered = np.sort(values)[::-1]
    return ordered[np.argmax(np.cumsum(ordered) ** 2 / np.arange(1, len(ordered) + 1))]


def _iter_runs(values: Iterable) -> Iterator[tuple[object, slice]]:
    """Yield the value and slice of each run of equal values."""
    end = 0
    for value, run in groupby(values):
        start, end = end, end + len(list(run))
        yield value, slice(start, end)


def _get_container(line: Line) -> Element:
    """Return the element that groups a line with its sibling lines."""
    block = line.block
    is_single_line = (
        block.parent and block.end - block.first == 1 and not block.is_article
    )
    return block.parent.frame if is_single_line else block.frame


def _are_table_cells(links: list[Line]) -> bool:
    """Return whether the links are cells in a table row that also contains other text."""
    cell = links[0].block
    is_cell = cell.tag in ("td", "th") and cell.end - cell.first == 1
    return is_cell and len(links) < cell.parent.end - cell.parent.first


def _element_signature(element: Element) -> tuple[str, str]:
    return element.tag, element.classes


class _TextDensityProfile:
    """Smoothed text-to-tag ratios of a page's lines, used to locate the main article."""

    def __init__(self, page: Page):
        self.page, self.lines = page, page.lines
        self.lengths = np.array(
            [max(len(line.text) - line.link_length, 0) for line in self.lines]
        )
        marks, self.factors = zip(*compute_line_penalties(page))
        ratios = np.multiply([tag_ratio(line) for line in self.lines], self.factors)
        steps = [
            1 + min(LAYOUT_LINES * line.layout_tags, len(KERNEL)) for line in self.lines
        ]
        positions = np.cumsum(steps) - steps[0]
        series = smooth(np.bincount(positions, ratios))
        for marked, run in _iter_runs(marks):
            # Marked boilerplate must be dense on its own, regardless of the surrounding lines.
            if marked:
                series[positions[run]] = smooth(ratios[run])
        series = np.log1p(series)
        above_threshold = (
            series >= cluster_threshold(series[positions])
        ) & ratios.any()
        self.density = series[positions]
        self.dense = above_threshold[positions]
        self.gaps, self.menus = self._gaps(marks)
        self.dense &= ~self.gaps
        # Dense lines in the same run share a run number; all other lines get 0.
        self.run_numbers = (1 + np.cumsum(~above_threshold)[positions]) * self.dense
        self.headlines = [
            i for i in self._dense_in(0, None) if self.lines[i].block.tag == "h1"
        ]

    def _gaps(self, marks: Iterable[Element | None]) -> np.ndarray:
        """Return masks of the gaps (non-dense links and boilerplate) and the menus among them."""
        gaps, menus = masks = np.zeros((2, len(self.lines)), bool)
        for (marked, is_link), run in _iter_runs(
            zip(marks, (line.is_link for line in self.lines))
        ):
            if marked:
                gaps[run] = not self.dense[run].any()
            elif is_link and not _are_table_cells(self.lines[run]):
                gaps[run] = not self.dense[run].all()
            if (
                is_link
                and sum(line.inline_tags for line in self.lines[run]) >= 2 * MENU_LINKS
            ):
                menus[run] = gaps[run]
        return masks

    def _headline_in(self, start: int, end: int) -> int | None:
        """Return the index of the last dense headline in ``[start, end)``, or None."""
        upper = bisect_left(self.headlines, end)
        return (
            self.headlines[upper - 1]
            if bisect_left(self.headlines, start) < upper
            else None
        )

    def _dense_in(self, start: int, end: int | None) -> list[int]:
        return (start + np.flatnonzero(self.dense[start:end])).tolist()

    def _openings(self) -> np.ndarray:
        """Return a mask of lead paragraphs: the first after a headline, with no menu in between."""
        is_lead = np.zeros(len(self.lines), bool)
        after_headline = False
        for i in np.flatnonzero(self.dense | self.menus).tolist():
            if self.lines[i].block.tag == "h1":
                after_headline = True
            elif self.menus[i] or self.lines[i].is_paragraph:
                is_lead[i], after_headline = after_headline, False
        return is_lead

    def _seed(self) -> tuple[Element, slice]:
        """Return the element with the highest total run score, and its highest-scoring run."""
        articles = self.page.inside(
            {elem for elem in self.page.elements if elem.is_article}
        )
        is_lead = self._openings()
        scored_runs = defaultdict(list)
        line_scores = (
            (self.lengths + LABEL_LENGTH * is_lead) * self.density * self.factors
        )
        for run in (
            run for number, run in _iter_runs(self.run_numbers.tolist()) if number
        ):
            container = _get_container(self.lines[run.start])
            while container.end < run.stop:
                container = container.parent.frame
            n_signals = int(is_lead[run].any()) + (container in articles)
            scored_runs[container].append(
                (line_scores[run].sum() * ARTICLE_WEIGHT**n_signals, run)
            )
        best = max(
            scored_runs, key=lambda elem: sum(score for score, _ in scored_runs[elem])
        )
        return best, max(scored_runs[best])[1]

    def _continues(self, part: Element, outer: Element, added: list[int]) -> bool:
        """Return whether the dense lines of ``outer`` outside ``part`` continue the same text."""
        lines = [self.lines[i] for i in added]
        is_whole_page = self.page.is_all_in(outer)
        paragraphs = [line for line in lines if line.block.tag == "p"]
        if self._headline_in(part.first, part.end) is not None:
            part_length = self.lengths[part.first : part.end].sum()
            added_length = sum(len(line.text) for line in paragraphs)
            return not is_whole_page and part_length <= OPENING_LENGTH < added_length
        headline = self._headline_in(outer.first - 1, part.first)
        if headline is not None and headline >= outer.first:
            if not (is_whole_page and self.menus[headline : part.first].any()):
                return True
        ancestors = self.page.around(
            {_get_container(line) for line in lines}, outer.frame
        )
        siblings = {
            _element_signature(elem) for elem in ancestors if elem.parent is part.parent
        }
        is_distinctive = (
            part.classes or part.tag == "section" or headline == outer.first - 1
        )
        matches_sibling = is_distinctive and _element_signature(part) in siblings
        return matches_sibling or (
            not is_whole_page and outer in map(_get_container, paragraphs)
        )

    def _grown(self, seed: Element) -> Element:
        """Expand the seed through its ancestors while the added runs continue its text."""
        articles = self.page.inside(
            {elem for elem in self.page.elements if elem.tag == "article"}
        )
        region = part = seed
        while part.parent:
            outer = part.parent.block
            added = self._dense_in(outer.first, part.first) + self._dense_in(
                part.end, outer.end
            )
            if outer in articles:
                region = outer
            elif part in articles or (
                added and not self._continues(part, outer, added)
            ):
                break
            elif added:
                region = outer
            part = outer
        return region

    def article(self) -> list[Line]:
        """Return the region's lines, excluding gaps and anything beyond a menu at either end.

        If the region has no headline, include the one directly above it.
        """
        seed, best_run = self._seed()
        region = self._grown(seed)
        indices = [i for i in range(region.first, region.end) if not self.gaps[i]]
        longest = max((self.lines[i] for i in indices), key=lambda line: len(line.text))

        def is_body_text(line: Line) -> bool:
            is_prose = line.block.tag in PROSE_TAGS or _element_signature(
                line.block
            ) == _element_signature(longest.block)
            return is_prose and not line.is_link

        core = [
            best_run.start,
            best_run.stop - 1,
            *(i for i in indices if is_body_text(self.lines[i])),
        ]
        first, last = min(core), max(core)
        if region.is_article or not self.page.is_all_in(region):
            dense = self._dense_in(region.first, region.end)
            first, last = min(first, dense[0]), max(last, dense[-1])
            while first > region.first and not self.menus[first - 1]:
                first -= 1
            while last + 1 < region.end and not self.menus[last + 1]:
                last += 1
        selected = [i for i in indices if first <= i <= last]
        # Drop trailing headings, which belong to the excluded content below them.
        while (
            selected[0] < selected[-1] < region.end - 1
            and self.lines[selected[-1]].block.tag in HEADING_TAGS
        ):
            selected.pop()
        if self._headline_in(0, region.end) == region.first - 1:
            selected.insert(0, region.first - 1)
        return [self.lines[i] for i in selected]


def main_text(html: str) -> str:
    """Return the article text in page order, with entities decoded and whitespace collapsed."""
    page = Page(html)
    if not page.lines or not (profile := _TextDensityProfile(page)).dense.any():
        return ""
    return " ".join(line.text for line in profile.article())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with the main ``text`` extracted from the full page.

    The text is empty if the page is null, empty or has no article. If regions tie, the first is
    used. An existing ``text`` column is overwritten. All other columns pass through, nulls and
    duplicate rows are preserved, and empty input returns no rows.
    """
    extracted = apply_text_kernel(
        lambda batch: [list(map(main_text, batch.to_pylist()))], "text string", "html"
    )
    return pages.withColumn("text", extracted["text"]).drop("html")
