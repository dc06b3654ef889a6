"""Extract the main text of web pages with a two-pass block classifier (Pomikálek, "Removing Boilerplate and
Duplicate Content from Web Corpora", 2011).

The first pass labels each block by its length, link density and stop-word density. The second resolves
undecided blocks from the nearest good or bad block on either side. Python only parses the page into
blocks; both passes are column expressions over a page's array of blocks, so no shuffle is needed.

A page's labels are encoded as a string with one letter per block: ``g`` good, ``b`` bad, and the
undecided classes ``n`` near-good, ``h`` heading and ``s`` short.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    col,
    concat,
    exists,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    reverse,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from siltflow.llm.corpus import make_text_udf
from siltflow.llm.html_blocks import ARTICLE, FURNITURE, MAIN, PLAIN, extract_blocks
from siltflow.llm.stop_words import STOP_WORDS

_BLOCKS_SCHEMA = """array<struct<
    text: string, link_chars: int, heading: boolean, region: int, family: int, stop_density: double>>"""
_WORD_PATTERN = re.compile(r"\w+")


@dataclass(frozen=True)
class BlockThresholds:
    """First-pass classification thresholds. Lengths are in characters, and densities are fractions."""

    short_length: int = 70
    good_length: int = 200
    low_stop_density: float = 0.08
    good_stop_density: float = 0.2
    max_link_density: float = 0.25
    # More lenient inside a marked content region, where only link lists are rejected.
    max_article_link_density: float = 0.75
    stop_words: frozenset[str] = STOP_WORDS


def extract(pages: DataFrame, rules: BlockThresholds | None = None) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and ``text``, the good blocks of its ``html`` joined by spaces.

    The text is empty if the HTML is null, empty or has no good block. If a marked article region holds
    the main content, only its blocks are considered and its boundaries count as good neighbours, which
    preserves short paragraphs. A region does not exclude outside blocks if it holds only a headline or
    teaser, or if it has neither a heading nor prose while the page has those elsewhere.
    """
    rules = rules or BlockThresholds()
    extract_features = partial(
        _extract_block_features,
        rules.stop_words,
        to_arrow_type(DataType.fromDDL(_BLOCKS_SCHEMA)),
    )
    labelled_blocks = transform(
        "blocks", lambda block: block.withField("label", _classify_block(rules, block))
    )
    column_exprs = {
        "blocks": labelled_blocks,
        "highest": F.expr(
            "coalesce(array_max(filter(blocks, b -> b.label IN ('g', 'h')).region), array_max(blocks.region))"
        ),
        "mark": when(_is_content_region(rules, ARTICLE), ARTICLE)
        .when(_is_content_region(rules, MAIN), MAIN)
        .otherwise(PLAIN),
        "considered": F.expr(
            f"if(mark > {PLAIN}, filter(blocks, b -> b.region >= mark), blocks)"
        ),
        # Promote a short paragraph to near-good if it shares a parent element with a good one.
        "families": F.expr(
            "array_distinct(filter(blocks, b -> b.label = 'g' AND b.family > 0).family)"
        ),
        # Demote good blocks in a rejected content region to near-good, so they are classified by context.
        "labels": F.expr(
            "transform(considered, b -> if(b.label = 's' AND array_contains(families, b.family)"
            " OR b.label = 'g' AND b.region > mark, 'n', b.label))"
        ),
        "good": _classify_by_context(
            array_join("labels", ""), edge=F.expr(f"if(mark > {PLAIN}, 'g', 'b')")
        ),
        "text": F.expr(
            "array_join(zip_with(considered, good, (b, g) -> if(g, b.text, NULL)), ' ')"
        ),
    }
    pages = pages.select(
        "page_id",
        "url",
        make_text_udf(extract_features, _BLOCKS_SCHEMA)("html").alias("blocks"),
    )
    for name, expr in column_exprs.items():
        pages = pages.withColumn(name, expr)
    return pages.select("page_id", "url", "text")


def _classify_block(rules: BlockThresholds, block: Column) -> Column:
    """Return a block's context-free label."""
    length = F.length(block.text)
    is_marked = block.region > PLAIN
    max_link_density = when(is_marked, rules.max_article_link_density).otherwise(
        rules.max_link_density
    )
    return (
        when(block.region == FURNITURE, "b")
        .when(block.heading & (is_marked | (block.link_chars == 0)), "h")
        .when(block.link_chars > max_link_density * length, "b")
        .when(length < rules.short_length, when(is_marked, "n").otherwise("s"))
        .when(
            block.stop_density < rules.low_stop_density,
            when(is_marked, "n").otherwise("b"),
        )
        .when(is_marked, "g")
        .when(_is_good_prose(rules, block), "g")
        .otherwise("n")
    )


def _is_good_prose(rules: BlockThresholds, block: Column) -> Column:
    return (block.stop_density >= rules.good_stop_density) & (
        F.length(block.text) >= rules.good_length
    )


def _is_content_region(rules: BlockThresholds, region: int) -> Column:
    """Check whether ``region`` holds the main content, based on the labelled ``blocks`` column.

    It does if one of its blocks is good prose regardless of markup. Otherwise its text must be at least
    as long as the prose outside, and it must have a good block if there is one outside.
    """

    def is_prose(block: Column) -> Column:
        return (F.length(block.text) >= rules.short_length) & (
            block.stop_density >= rules.low_stop_density
        )

    def has_good_block(blocks: Column) -> Column:
        return exists(blocks, lambda block: block.label == "g")

    def count_chars(blocks: Column) -> Column:
        return aggregate(
            blocks, lit(0), lambda total, block: total + F.length(block.text)
        )

    inside = F.filter(
        "blocks", lambda block: (block.region >= region) & (block.label != "b")
    )
    outside = F.filter(
        "blocks", lambda block: (block.region < region) & block.label.isin("g", "n")
    )
    has_good_prose = exists(
        inside, lambda block: (block.label == "g") & _is_good_prose(rules, block)
    )
    has_enough_text = count_chars(inside) >= count_chars(F.filter(outside, is_prose))
    return (col("highest") >= region) & (
        has_good_prose
        | has_enough_text & (has_good_block(inside) | ~has_good_block(outside))
    )


def _classify_by_context(labels: Column, edge: Column) -> Column:
    """Return an is-good flag per block, resolving each run of undecided blocks from the labels at its ends."""
    # If the page has no good block, fall back to treating near-good blocks as good.
    labels = when(labels.contains("g"), labels).otherwise(translate(labels, "n", "g"))
    runs = regexp_extract_all(concat(edge, labels, edge), lit("(?=([gb][nhs]*[gb]))"))

    def classify_run(run: Column) -> Column:
        """Return is-good flags for a run's undecided blocks and the decided block that ends it."""
        size = F.length(run) - 2
        after_good = run.startswith("g")
        before_good = run.endswith("g")
        # Between a good and a bad block, extend the good span to the furthest near-good block. A heading
        # counts as near-good only if the good text follows it.
        leading = (
            when(after_good & before_good, size)
            .when(after_good, _distance_to_last(run, "n"))
            .otherwise(0)
        )
        trailing = when(
            ~after_good & before_good, _distance_to_last(reverse(run), "nh")
        ).otherwise(0)
        return concat(
            array_repeat(lit(True), leading),
            array_repeat(lit(False), size - leading - trailing),
            array_repeat(lit(True), trailing),
            array(before_good),
        )

    return flatten(transform(runs, classify_run))


def _distance_to_last(run: Column, labels: str) -> Column:
    """Return the distance from a run's first block to the last block with one of ``labels``, or 0 if none."""
    return F.length(regexp_extract(run, f"^.(.*[{labels}])", 1))


def _extract_block_features(
    stop_words: frozenset[str], kind: pa.DataType, pages: pa.Array
) -> pa.Array:
    def compute_stop_density(text: str) -> float:
        words = _WORD_PATTERN.findall(text.lower())
        return sum(map(stop_words.__contains__, words)) / max(len(words), 1)

    blocks = [
        [(*block, compute_stop_density(block.text)) for block in extract_blocks(html)]
        for html in pages.to_pylist()
    ]
    return pa.array(blocks, kind)
