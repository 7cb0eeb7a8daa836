"""Extract the main text of web pages with a two-pass, rule-based block classifier (based on Pomikalek, 2011).

The first pass classifies each block independently by length, link density, stop-word density and
page region. In the second pass, undecided blocks inherit a label from their nearest decided
neighbours.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from enum import Enum, auto

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.html_blocks import Block, Region, split_blocks
from shelfrank.llm.stop_words import STOP_WORDS


class Label(Enum):
    GOOD = auto()
    BAD = auto()
    NEARLY_GOOD = auto()
    SHORT = auto()


@dataclass(frozen=True)
class BlockRules:
    """Classification thresholds. Lengths are in characters; densities are fractions of characters or words."""

    short: int = 70
    long: int = 200
    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.7
    few_stop_words: float = 0.1
    many_stop_words: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS

    def label(self, block: Block, inside: bool) -> Label:
        """Return the first-pass label. ``inside`` an article, blocks with few stop words (e.g. tables) stay undecided."""
        if block.link_density > (
            self.max_link_density_in_article if inside else self.max_link_density
        ):
            return Label.BAD
        if not inside and block.text.startswith(("©", "Copyright ")):
            return Label.BAD
        if len(block.text) < self.short:
            return Label.SHORT
        words = block.text.lower().split()
        density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if density < self.few_stop_words:
            return Label.SHORT if inside else Label.BAD
        return (
            Label.GOOD
            if density >= self.many_stop_words and len(block.text) >= self.long
            else Label.NEARLY_GOOD
        )


def extract_main_text(pages: DataFrame, rules: BlockRules = BlockRules()) -> DataFrame:
    """Add ``text`` (the main content of the full page in ``html``) and ``n_chars``, without a shuffle.

    Blocks and words are separated by single spaces. Null, empty and boilerplate-only pages produce
    an empty string. Malformed markup is parsed on a best-effort basis.
    """

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        raw_pages = (page.as_py() or b"" for page in column)
        return pa.array(
            [
                select_main_text(page.decode(errors="replace"), rules)
                for page in raw_pages
            ],
            pa.string(),
        )

    return pages.withColumn("text", extract(F.col("html").cast("binary"))).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def select_main_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of the good blocks in the page's content region: articles, main or the rest of the page.

    The region with the most prose is selected, with ties going to the more specific region. Comments can
    be longer than the article, so a more specific region replaces the longest one if it has both a title
    and prose and the longest has no title. Otherwise it is kept alongside the longest if it has a title
    or at least half as much prose.
    """
    blocks = split_blocks(html)
    contents = [
        _extract_region_content(blocks, region, rules)
        for region in (Region.ARTICLE, Region.MAIN, Region.PAGE)
    ]
    longest = max(contents, key=lambda content: (content.prose, bool(content.blocks)))
    more_specific = contents[: contents.index(longest)]
    selected = [
        content
        for content in more_specific
        if content.has_title or 2 * content.prose >= longest.prose
    ]
    if longest.has_title or not any(
        content.has_title and content.prose for content in selected
    ):
        selected.append(longest)
    selected_ids = {id(block) for content in selected for block in content.blocks}
    return " ".join(block.text for block in blocks if id(block) in selected_ids)


@dataclass(frozen=True, eq=False)
class _RegionContent:
    """A region's good blocks and the character count of those classified as prose in the first pass."""

    blocks: list[Block]
    prose: int

    @property
    def has_title(self) -> bool:
        return any(block.element.tag == "h1" for block in self.blocks)


def _extract_region_content(
    blocks: list[Block], region: Region, rules: BlockRules
) -> _RegionContent:
    candidates = [block for block in blocks if block.region is region]
    labels = [
        rules.label(block, inside=region is not Region.PAGE) for block in candidates
    ]
    prose_ids = {
        id(block)
        for block, label in zip(candidates, labels)
        if label in (Label.GOOD, Label.NEARLY_GOOD)
    }
    if region is not Region.ARTICLE:
        labels = _restrict_to_main_container(candidates, labels, rules)
    selected = list(
        _select_blocks_by_context(
            candidates,
            labels,
            beyond=Label.BAD if region is Region.PAGE else Label.GOOD,
        )
    )
    return _RegionContent(
        selected, sum(len(block.text) for block in selected if id(block) in prose_ids)
    )


def _restrict_to_main_container(
    blocks: list[Block], labels: list[Label], rules: BlockRules
) -> list[Label]:
    """Relabel blocks, treating the container with the most prose and its matching siblings as the article.

    Used for regions without article markup. Notices and comments also look like prose, but appear
    before the article's title or after its end.
    """
    prose_chars = Counter()
    for block, label in zip(blocks, labels):
        if label in (Label.GOOD, Label.NEARLY_GOOD):
            prose_chars[block.container] += len(block.text)
    if not prose_chars:
        return labels
    article = max(prose_chars, key=prose_chars.get)
    in_article = [
        article.holds(block.element) or article.is_twin_of(block.container)
        for block in blocks
    ]
    start, stop = in_article.index(True), len(blocks) - in_article[::-1].index(True)
    if not any(block.element.tag == "h1" for block in blocks[start:stop]):
        titles = (
            i
            for i in range(start)
            if blocks[i].element.tag == "h1"
            or (blocks[i].is_heading and i == start - 1)
        )
        start = next(titles, start)
    new_labels = [Label.BAD] * len(blocks)
    for i in range(start, stop):
        label = (
            rules.label(blocks[i], inside=True)
            if in_article[i] and article.tag not in ("html", "body")
            else labels[i]
        )
        new_labels[i] = (
            Label.GOOD
            if label is Label.NEARLY_GOOD and blocks[i].container is article
            else label
        )
    return new_labels


Neighbour = tuple[Block | None, Label]


def _select_blocks_by_context(
    blocks: list[Block], labels: list[Label], beyond: Label
) -> Iterator[Block]:
    """Run the second pass and yield the good blocks. ``beyond`` is the label assumed past either end of the list."""
    labelled_blocks = list(zip(blocks, labels))
    prev_neighbours = _find_decided_neighbours(labelled_blocks, beyond)
    next_neighbours = reversed(
        _find_decided_neighbours(reversed(labelled_blocks), beyond)
    )
    for (block, label), preceding, following in zip(
        labelled_blocks, prev_neighbours, next_neighbours
    ):
        if label is Label.GOOD or (
            label is not Label.BAD and _inherits_good_label(block, preceding, following)
        ):
            yield block


def _find_decided_neighbours(
    labelled_blocks: Iterable[Neighbour], beyond: Label
) -> list[Neighbour]:
    neighbours, last_decided = [], (None, beyond)
    for block, label in labelled_blocks:
        neighbours.append(last_decided)
        if label in (Label.GOOD, Label.BAD):
            last_decided = (block, label)
    return neighbours


def _inherits_good_label(
    block: Block, preceding: Neighbour, following: Neighbour
) -> bool:
    """Return whether an undecided block inherits the good label from its neighbours.

    If both neighbours agree, their label applies. Otherwise the block is good if it is a heading before
    the good neighbour, is in an article or main region, or is inside the good neighbour's container.
    """
    good_neighbours = [
        neighbour for neighbour, label in (preceding, following) if label is Label.GOOD
    ]
    if len(good_neighbours) != 1:
        return bool(good_neighbours)
    if block.is_heading and following[1] is Label.GOOD:
        return True
    return block.region is not Region.PAGE or good_neighbours[0].container.holds(
        block.container
    )
