"""Extract the main text of web pages by two-pass block classification (after Pomikálek).

The first pass classifies each block by length, link density and stop-word density. The second
labels undecided blocks from their nearest good or bad neighbours. Python is only used to split
pages into blocks; both passes are Spark expressions and require no shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    exists,
    get,
    lit,
    reverse,
    struct,
    transform,
    when,
    zip_with,
)

from tabclass.functions.columns import column, temp_column_name
from tabclass.llm.batches import apply_per_text
from tabclass.llm.expressions import bind, exclusive_scan
from tabclass.llm.html_blocks import (
    ARTICLE,
    BLOCK_FIELDS,
    MAIN,
    PAGE,
    TITLE_AREA,
    split_blocks,
)

# The most common function words in English, German, French and Spanish, in that order.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his if in is it
    its not of on or she so that the their there they this to was we were which will with you
    aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen einer er es
    für hat im in ist mit nach nicht oder sich sie sind um und von war wie wird zu zum zur
    à au aux avec ce cette comme dans de des du elle en est et il ils la le les mais ne nous on
    ou par pas plus pour que qui sa se ses son sont sur un une vous
    a al como con de del el en es esta este ha la las le lo los más no o para pero por que se
    si sin sobre son su sus un una y ya
    """.split())

_BAD, _SHORT, _NEAR_GOOD, _GOOD = range(4)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first, context-free classification pass.

    A block is bad if its link density exceeds `max_link_share`, and undecided if it is shorter than
    `short_chars`. A longer block is good if it meets `long_chars` and `high_stop_share`, near-good
    if it meets `low_stop_share`, and bad otherwise. Inside an article identified by the markup,
    link density may reach `max_marked_link_share` and stop words are not required.
    """

    short_chars: int = 70
    long_chars: int = 200
    low_stop_share: float = 0.1
    high_stop_share: float = 0.18
    max_link_share: float = 0.33
    max_marked_link_share: float = 0.66
    stop_words: frozenset[str] = STOP_WORDS


def extract_main_text(
    pages: DataFrame, rules: BlockRules = BlockRules(), html_column: str = "html"
) -> DataFrame:
    """Add a `blocks` column with the text blocks of each page's article, in document order.

    Character references are decoded and whitespace within a block is collapsed. Menus, ads,
    notices, forms and comments identified by the markup are dropped before classification. Null or
    empty pages and pages without an article produce no blocks. Each row is parsed independently
    and in full, regardless of page length or malformed markup.
    """
    stop_words = rules.stop_words
    temp_name = temp_column_name()
    parsed = apply_per_text(
        lambda page: (split_blocks(page.decode(errors="replace"), stop_words),),
        f"blocks array<struct<{BLOCK_FIELDS}>>",
        column(html_column),
    )
    blocks = col(temp_name).blocks
    texts = bind(
        _find_article_zone(blocks), lambda zone: _main_text(blocks, zone, rules)
    )
    return (
        pages.withColumn(temp_name, parsed).withColumn("blocks", texts).drop(temp_name)
    )


def _non_link_length(block: Column) -> Column:
    return F.length(block.text) * (1 - block.link_share)


def _find_article_zone(blocks: Column) -> Column:
    """Return the narrowest zone that contains most of the non-link text.

    An article with an `h1` and body text is selected regardless of its length.
    """

    def sum_non_link_length(min_zone: int) -> Column:
        zone_blocks = F.filter(blocks, lambda block: block.zone >= min_zone)
        return aggregate(
            zone_blocks, lit(0.0), lambda total, block: total + _non_link_length(block)
        )

    def article_has_level(heading_level: int) -> Column:
        return exists(
            blocks,
            lambda block: (block.zone == ARTICLE) & (block.heading == heading_level),
        )

    return (
        when(article_has_level(1) & article_has_level(0), ARTICLE)
        .when(2 * sum_non_link_length(ARTICLE) > sum_non_link_length(PAGE), ARTICLE)
        .when(2 * sum_non_link_length(MAIN) > sum_non_link_length(PAGE), MAIN)
        .otherwise(PAGE)
    )


def _main_text(blocks: Column, zone: Column, rules: BlockRules) -> Column:
    def is_candidate(block: Column) -> Column:
        is_headline = (block.heading == 1) & (
            (block.zone == TITLE_AREA) | (block.zone > PAGE)
        )
        return (block.zone >= zone) | is_headline

    has_article_markup = zone > PAGE
    labelled = bind(
        F.filter(blocks, is_candidate),
        lambda b: _classify_blocks(b, has_article_markup, rules),
    )
    return bind(
        labelled, lambda bound: _select_blocks_by_context(bound, has_article_markup)
    )


def _classify_blocks(
    blocks: Column, has_article_markup: Column, rules: BlockRules
) -> Column:
    """Add a first-pass `label` to each block.

    The block with the most non-link text is labelled good and its siblings do not require stop
    words, so that short articles and articles in other languages are also extracted.
    """
    max_link_density = when(has_article_markup, rules.max_marked_link_share).otherwise(
        rules.max_link_share
    )

    def score_block(block: Column) -> Column:
        text_length = when(
            block.link_share <= max_link_density, _non_link_length(block)
        )
        return struct(text_length.alias("prose"), block.parent.alias("parent"))

    def classify_block(block: Column, top_score: Column) -> Column:
        length = F.length(block.text)
        is_long_prose = (length >= rules.long_chars) & (
            block.stop_share >= rules.high_stop_share
        )
        return (
            when((block.link_share > max_link_density) & (block.heading != 1), _BAD)
            .when(score_block(block) == top_score, _GOOD)
            .when(length < rules.short_chars, _SHORT)
            .when(is_long_prose, _GOOD)
            .when(block.stop_share >= rules.low_stop_share, _NEAR_GOOD)
            .when(has_article_markup | (block.parent == top_score.parent), _SHORT)
            .otherwise(_BAD)
        )

    return bind(
        array_max(transform(blocks, score_block)),
        lambda top_score: transform(
            blocks, lambda b: b.withField("label", classify_block(b, top_score))
        ),
    )


def _select_blocks_by_context(blocks: Column, has_article_markup: Column) -> Column:
    """Return the text of good blocks and of undecided blocks that inherit the good label.

    An undecided block is good if it lies between two good neighbours. One is enough if the block is
    near-good, is that neighbour's sibling, or is inside a marked-up article, whose boundaries count
    as good. Headings are classified by the content that follows them.
    """

    def get_decided_label(block: Column) -> Column:
        label = struct(
            (block.label == _GOOD).alias("is_good"), block.parent.alias("parent")
        )
        return when(block.label.isin(_BAD, _GOOD), label)

    def find_preceding_labels(ordered_blocks: Column) -> Column:
        null_label = lit(None).cast("struct<is_good: boolean, parent: long>")
        return exclusive_scan(
            transform(ordered_blocks, get_decided_label),
            null_label,
            lambda a, b: coalesce(b, a),
        )

    def select_text(block: Column, neighbour_pair: Column) -> Column:
        def is_good(neighbour: Column) -> Column:
            return coalesce(neighbour.is_good, has_article_markup)

        def inherits_good_label(neighbour: Column) -> Column:
            can_inherit = (
                has_article_markup
                | (block.label == _NEAR_GOOD)
                | (neighbour.parent == block.parent)
            )
            return is_good(neighbour) & can_inherit

        before = neighbour_pair[0]
        after = neighbour_pair[1]
        is_good_by_context = (
            (is_good(before) & is_good(after))
            | inherits_good_label(before)
            | inherits_good_label(after)
        )
        is_selected = (
            when(block.label.isin(_BAD, _GOOD), block.label == _GOOD)
            .when((block.heading > 0) & is_good(after), True)
            .when((block.heading > 1) & (block.next_label == _BAD), False)
            .otherwise(is_good_by_context)
        )
        return when(is_selected, block.text)

    following_labels = reverse(find_preceding_labels(reverse(blocks)))
    neighbours = zip_with(
        find_preceding_labels(blocks), following_labels, lambda a, b: array(a, b)
    )
    with_next_label = transform(
        blocks, lambda b, i: b.withField("next_label", get(blocks, i + 1).label)
    )
    return array_compact(zip_with(with_next_label, neighbours, select_text))
