"""Detect boilerplate from a page's markup and compute penalties on its text-to-tag ratios.

Text in an element that is clearly a menu, an advert or similar boilerplate counts as markup. A name
that only contains a boilerplate keyword, such as ``related-work``, is a weak hint that dense prose
can outweigh. The hint is ignored if the name just repeats a section heading as a link anchor.
"""

import re
from collections import defaultdict
from itertools import accumulate
from typing import NamedTuple

from sluicebox.llm.html_lines import HEADING_TAGS, PROSE_TAGS, Element, Page

HINT_FACTOR = 0.1

BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
# Keywords in a class, id or role that indicate boilerplate around the main content.
BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies reply search share sidebar social sponsor sponsored subscribe
    widget""".split()
)
# Words that only describe an element's position or layout.
NEUTRAL_WORDS = set(
    """area article articles author bar block blog body bottom box button buttons card col column
    container content entry form global inline inner item items left link links list main meta
    module news outer page panel post posts primary reader right row secondary section side signup
    site slot sticky stories text thread title top unit user wrap wrapper""".split()
)
# Names on these elements, and on anything inside a code block, are used only for styling.
STYLED_TAGS = HEADING_TAGS | {"th", "thead", "tr"}
CODE_TAGS = {"code", "pre"}
NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Classes such as "has-sidebar" or "tag-social" qualify an element without identifying its role.
QUALIFIER_PATTERN = re.compile(r"\b(?:has|with|without|no|tag|category)[-_]\S*")


class BoilerplatePenalty(NamedTuple):
    """The multiplier for text-to-tag ratios inside an element marked as boilerplate."""

    marked: Element | None = None
    factor: float = 1.0


def _words(text: str) -> set[str]:
    return {
        part.lower() for part in NAME_PART_PATTERN.findall(text) if len(part) > 1
    } - NEUTRAL_WORDS


def _name_penalty_factor(names: str) -> float:
    factor = 1.0
    for name in QUALIFIER_PATTERN.sub("", names).split():
        words = _words(name)
        if words & BOILERPLATE_WORDS:
            factor = min(factor, HINT_FACTOR if words - BOILERPLATE_WORDS else 0.0)
    return factor


def _name_matches_heading(page: Page, element: Element) -> bool:
    """Return whether ``element`` starts with a heading that matches its name, then a paragraph."""
    if element.end - element.first < 2:
        return False
    heading, next_line = page.lines[element.first : element.first + 2]
    is_section = heading.block.tag in HEADING_TAGS and next_line.is_paragraph
    name_words = _words(element.names) - (_words(element.classes) - BOILERPLATE_WORDS)
    return is_section and name_words <= _words(heading.text)


def _has_prose(page: Page, elements: set[Element]) -> bool:
    return any(line.holder in elements and line.is_paragraph for line in page.lines)


def _find_elements_containing(page: Page, tags: set[str]) -> set[Element]:
    return page.around({line.holder for line in page.lines if line.block.tag in tags})


def _find_comment_articles(page: Page, h1_ancestors: set[Element]) -> set[Element]:
    """Find articles nested in an article with its own prose, the HTML convention for comments."""
    in_article = page.inside({el for el in page.elements if el.tag == "article"})
    nested = {
        el
        for el in in_article - h1_ancestors
        if el.tag == "article" and el.parent in in_article
    }
    return (
        nested
        if nested and _has_prose(page, in_article - page.inside(nested))
        else set()
    )


def _find_byline_posts(page: Page, h1_ancestors: set[Element]) -> set[Element]:
    """Find similar siblings that each start with a byline, after the headline's first paragraph."""
    lines = page.lines
    sibling_groups = defaultdict(list)
    h1_index = next(
        (i for i, line in enumerate(lines) if line.block.tag == "h1"), len(lines)
    )
    body_start = next(
        (i for i in range(h1_index, len(lines)) if lines[i].is_paragraph), len(lines)
    )
    for el in page.elements:
        if (
            body_start < el.first < el.end - 1
            and el.tag in ("div", "li")
            and el not in h1_ancestors
        ):
            first, *rest = lines[el.first : min(el.end, el.first + 3)]
            has_byline = first.link_length and not (
                first.is_paragraph or first.block.tag in PROSE_TAGS
            )
            if has_byline and any(line.block.tag == "p" for line in rest):
                sibling_groups[el.parent, el.tag, el.classes].append(el)
    threads = (posts for posts in sibling_groups.values() if len(posts) > 1)
    return {
        post
        for posts in threads
        if posts[0].parent not in h1_ancestors
        for post in posts
    }


def _find_content_wrappers(
    page: Page, marked: set[Element], h1_ancestors: set[Element]
) -> set[Element]:
    """Find elements wrapping an article with a headline, or else the headline and most prose.

    If excluding the ``marked`` elements would leave no prose at all, an article element or a
    second-level heading is accepted in place of the headline.
    """
    if articles := {el for el in h1_ancestors if el.is_article}:
        return page.around(articles)
    candidates = {el for el in h1_ancestors if not _is_header(el)}
    if not _has_prose(page, set(page.elements) - page.inside(marked)):
        candidates |= {
            el
            for el in _find_elements_containing(page, {"h2"})
            if el.tag in ("div", "form")
        }
        candidates |= page.around({el for el in page.elements if el.is_article})
    prefix_sums = [
        0,
        *accumulate(len(line.text) * (line.block.tag == "p") for line in page.lines),
    ]
    return {
        el
        for el in candidates
        if 2 * (prefix_sums[el.end] - prefix_sums[el.first]) > prefix_sums[-1]
    }


def _is_header(element: Element) -> bool:
    return element.tag == "header" or "header" in element.names.lower()


def _find_section_headers(page: Page, marked: set[Element]) -> set[Element]:
    """Find marked headers that contain a section's heading, as opposed to the site header."""
    headers = set(filter(_is_header, marked)) & _find_elements_containing(
        page, HEADING_TAGS
    )
    return {
        el
        for el in headers
        if el.parent.is_article or not page.is_all_in(el.parent.block)
    }


def compute_line_penalties(page: Page) -> list[BoilerplatePenalty]:
    """Return each line's innermost marked ancestor and the minimum factor of all such ancestors."""
    h1_ancestors = _find_elements_containing(page, {"h1"})
    code_elements = page.inside({el for el in page.elements if el.tag in CODE_TAGS})
    named_elements = (
        el for el in page.elements if el.names and el.tag not in STYLED_TAGS
    )
    factors = {
        el: _name_penalty_factor(el.names)
        for el in named_elements
        if el not in code_elements
    }
    tag_matches = {el for el in page.elements if el.tag in BOILERPLATE_TAGS}
    factors |= dict.fromkeys(
        tag_matches
        | _find_comment_articles(page, h1_ancestors)
        | _find_byline_posts(page, h1_ancestors),
        0.0,
    )
    marked = {el for el, factor in factors.items() if factor < 1}
    marked -= {el for el in marked if factors[el] and _name_matches_heading(page, el)}
    marked -= _find_content_wrappers(
        page, marked, h1_ancestors
    ) | _find_section_headers(page, marked)
    penalties = {None: BoilerplatePenalty()}
    for el in page.elements:
        inherited = penalties[el.parent]
        penalties[el] = (
            BoilerplatePenalty(el, min(factors[el], inherited.factor))
            if el in marked
            else inherited
        )
    return [penalties[line.holder] for line in page.lines]
