"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently: body text is long, with high stop word density
and low link density. This leaves headings and short paragraphs undecided, so the second pass labels
them from their nearest classified neighbours (after Pomikálek, "Removing Boilerplate and Duplicate
Content from Web Corpora", 2011). If the markup identifies an article, or boilerplate such as menus
and comments, both passes use it to restrict the candidate blocks. Pages are processed
independently, with no shuffle.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from chatledger.llm.html_blocks import (
    AROUND_TITLE,
    FURNITURE,
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    Region,
    split_blocks,
)
from chatledger.llm.staging import sanitize_text
from chatledger.llm.words import apply_in_slices

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be been but by can for from had has have he her his i if in is it its not of
    on or she that the their there they this to was we were which who will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einer er es für hat ich im
    ist mit nach nicht sich sie sind und von war wie wird zu
    à au aux avec ce dans de du elle en est et il je la le les mais ne nous ou par pas plus pour que
    qui sa se son sont sur un une
    al como con del el ha las lo los más no o para pero por su sus una y
    """.split())

GOOD, BAD, NEARLY_GOOD, UNSURE = range(4)

# Python raises an error when parsing a decimal integer with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile("&#([0-9]{9,})")


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass classification thresholds. Lengths are in characters; densities are fractions."""

    short: int = 70
    long: int = 200
    some_stop_words: float = 0.12
    many_stop_words: float = 0.2
    link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame,
    thresholds: BlockThresholds = BlockThresholds(),
    html: str = "html",
    output_col: str = "text",
) -> DataFrame:
    """Add a column with each page's main text, joining its blocks with a single space.

    Character references are decoded and whitespace is collapsed. Null, empty or boilerplate-only
    pages yield an empty string. Malformed markup is parsed on a best-effort basis, with no depth or
    length limit. Every row, including duplicates, is processed independently. If two articles tie,
    the first is used.
    """

    @arrow_udf("string")
    def main_text_udf(html_batch: pa.Array) -> pa.Array:
        def extract_slice(html_slice: pa.Array) -> pa.Array:
            return pa.array(
                [
                    extract_page_text(page, thresholds)
                    for page in html_slice.to_pylist()
                ],
                pa.string(),
            )

        return apply_in_slices(extract_slice, html_batch)

    return pages.withColumn(output_col, main_text_udf(sanitize_text(html)))


def extract_page_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Extract the main text from a single page."""
    html = _LONG_CHAR_REFERENCE.sub(
        lambda match: "&#0" + match[1].lstrip("0")[:8], html
    )
    blocks, in_article = _select_candidate_blocks(*split_blocks(html))
    labels = [_classify_block(block, thresholds, in_article) for block in blocks]
    if not in_article and GOOD not in labels:
        labels = _promote_best(blocks, labels)
    keep_mask = _reclassify_by_neighbours(blocks, labels, in_article)
    return " ".join(block.text for block, keep in zip(blocks, keep_mask) if keep)


def _select_candidate_blocks(
    blocks: list[Block], regions: list[Region]
) -> tuple[list[Block], bool]:
    """Return the blocks not excluded by the markup, and whether they form an article region."""
    # An element with the title and most of the text is a page wrapper, whatever its class or id.
    page = _RegionCoverage(blocks, [True] * len(blocks))
    boilerplate = [
        region
        for region in regions
        if region.role == FURNITURE
        and not (
            region.tag in ("div", "form")
            and page.titled(region)
            and page.share(region) > 0.5
        )
    ]
    depth_deltas = [0] * (len(blocks) + 1)
    for region in boilerplate:
        depth_deltas[region.first] += 1
        depth_deltas[region.end] -= 1
    boilerplate_depths = list(accumulate(depth_deltas))

    content = _RegionCoverage(blocks, [not depth for depth in boilerplate_depths])
    if not (
        articles := [region for region in regions if content.may_be_article(region)]
    ):
        return [
            block for block, depth in zip(blocks, boilerplate_depths) if not depth
        ], False
    article = max(articles, key=content.standing)
    for header in boilerplate:
        is_article_header = (
            header.tag == "header"
            and article.first <= header.first < header.end <= article.end
        )
        if is_article_header and blocks[header.first].tag == "h1":
            boilerplate_depths[header.first] -= 1
    start = article.first
    if start and blocks[start - 1].tag == "h1" and not content.titled(article):
        start -= 1
    return [
        blocks[i] for i in range(start, article.end) if not boilerplate_depths[i]
    ], True


class _RegionCoverage:
    """Measures how much of the selected blocks' text falls within a region."""

    def __init__(self, blocks: list[Block], mask: Sequence[bool]) -> None:
        pairs = list(zip(blocks, mask))
        body_lengths = (
            len(b.text) * (1 - b.link_density) * (keep and b.tag != "h1")
            for b, keep in pairs
        )
        self._body = [0, *accumulate(body_lengths)]
        self._titles = [0, *accumulate(keep and b.tag == "h1" for b, keep in pairs)]

    def titled(self, region: Region) -> bool:
        return self._titles[region.end] > self._titles[region.first]

    def share(self, region: Region) -> float:
        return (self._body[region.end] - self._body[region.first]) / (
            self._body[-1] or 1
        )

    def may_be_article(self, region: Region) -> bool:
        if region.role == AROUND_TITLE:
            return self.titled(region) and self.share(region) > 1 / 2
        min_share = 0 if self.titled(region) else 1 / 3
        return region.role != FURNITURE and self.share(region) > min_share

    def standing(self, region: Region) -> tuple:
        """Return a ranking key: role, then title presence, then the tightest fit to most of the text."""
        has_title = self.titled(region)
        share = self.share(region)
        return (
            region.role,
            has_title,
            2 - share if has_title and share > 1 / 2 else share,
        )


def _classify_block(block: Block, thresholds: BlockThresholds, in_article: bool) -> int:
    """Classify a block on its own (first pass). Tables, code and other languages lack stop words,
    so low stop word density rejects a block only if the markup does not suggest it is content.
    """
    if block.link_density > thresholds.link_density:
        return BAD
    if not in_article and "©" in block.text and len(block.text) < thresholds.long:
        return BAD
    if len(block.text) < thresholds.short:
        return UNSURE
    words = block.text.lower().split()
    stop_word_density = sum(map(thresholds.stop_words.__contains__, words)) / len(words)
    if (
        stop_word_density >= thresholds.many_stop_words
        and len(block.text) >= thresholds.long
    ):
        return GOOD
    if stop_word_density >= thresholds.some_stop_words:
        return GOOD if in_article else NEARLY_GOOD
    return UNSURE if in_article or block.tag in PROSE_TAGS else BAD


def _promote_best(blocks: list[Block], labels: list[int]) -> list[int]:
    """Promote the next-best blocks to `GOOD` on a page too short to have any good blocks."""
    if NEARLY_GOOD in labels:
        return [GOOD if label == NEARLY_GOOD else label for label in labels]
    return [
        GOOD if label == UNSURE and block.tag in ("p", "h1", "body", "") else label
        for block, label in zip(blocks, labels)
    ]


def _reclassify_by_neighbours(
    blocks: list[Block], labels: list[int], in_article: bool
) -> list[bool]:
    """Resolve undecided blocks from their neighbours (second pass) and return a keep mask.

    Article boundaries count as good neighbours; page boundaries count as bad ones.
    """

    def find_neighbours(scan_order: range) -> dict[int, tuple[bool, int | None]]:
        neighbours = {}
        last_classified = (in_article, None)
        for i in scan_order:
            neighbours[i] = last_classified
            if labels[i] in (GOOD, BAD):
                last_classified = labels[i] == GOOD, blocks[i].parent
        return neighbours

    indices = range(len(blocks))
    before = find_neighbours(indices)
    after = find_neighbours(indices[::-1])
    keep_mask = []
    for i, (block, label) in enumerate(zip(blocks, labels)):
        good_parents = [parent for is_good, parent in (before[i], after[i]) if is_good]
        if label in (GOOD, BAD):
            keep = label == GOOD
        elif block.tag in HEADING_TAGS:
            keep = after[i][0] or (in_article and block.tag == "h1")
        elif len(good_parents) == 1 and label == UNSURE:
            keep = block.tag in PROSE_TAGS and good_parents[0] in (None, block.parent)
        else:
            keep = bool(good_parents)
        keep_mask.append(keep)
    return keep_mask
