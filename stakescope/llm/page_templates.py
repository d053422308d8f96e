"""Extract the main text of web pages by inferring each host's template.

The method follows Arasu and Garcia-Molina (2003). A page's tokens are its elements and text
blocks, each qualified by its role. Tokens with matching counts on every page of a host have the
same *occurrence vector* and form an equivalence class. A class is valid if it is large and
frequent, has a consistent order across pages, and nests within a single other class. The valid
classes make up the template, and its variable regions are the slots. The article is the slot that
varies most across the host's pages, excluding template text.

Occurrence vectors are represented by combined hashes and never materialized, so every step is an
aggregation and no task has to collect all of a host's pages. Elements marked up as boilerplate
are never extracted, which also covers hosts with too few pages to infer a template.
"""

from collections import Counter
from collections.abc import Mapping, Set
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_entries,
    min_by,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stakescope.llm.arrays import Batches, slices
from stakescope.llm.frames import map_batches
from stakescope.llm.markup import HEADING_TAGS, Block, Element, Page, Purpose
from stakescope.operators.joins import join_null_safe, lookup
from stakescope.scratch import materialize_to_parquet

TOKEN_FIELDS = ("position", "token", "times", "parent", "slot", "chars")
HOST_PATTERN = r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"

# Pages that differ only in blocks shorter than this are treated as duplicates.
MIN_DISTINCTIVE_CHARS = 100


@dataclass(frozen=True)
class SupportThreshold:
    """Minimum number and share of a host's distinct pages that must contain a template class.

    The default share also caps a template at 20 times the token count of the host's average page.
    Text among varying elements, such as a closing line among paragraphs, requires more pages.
    """

    least_pages: int = 3
    least_share: float = 0.05
    least_pages_among_varying: int = 8


def _host() -> Column:
    return nullif(lower(regexp_extract("url", HOST_PATTERN, 1)), lit("")).alias("host")


def _html() -> Column:
    return coalesce(col("html").cast("string"), lit("")).alias("html")


def _is_prose(block: Block) -> bool:
    return block.element.purpose == Purpose.CONTENT and not block.is_link


def _tokens(page: Page) -> list[tuple]:
    """Return distinct tokens as ``TOKEN_FIELDS`` tuples in document order; elements have no ``slot``."""
    rows = [
        (el.position, el.role, el.parent and el.parent.role, None, 0)
        for el in page.elements
    ]
    rows += [
        (
            block.position,
            block.token,
            block.element.role,
            block.element.slot.role,
            len(block.text) * _is_prose(block),
        )
        for block in page.blocks
    ]
    counts = Counter(token for _, token, *_ in rows)
    rows.sort(key=lambda row: row[0])
    return [
        (pos, token, counts.pop(token), *rest)
        for pos, token, *rest in rows
        if token in counts
    ]


def _page_fingerprint(page: Page) -> int:
    """Return a hash shared by duplicate pages, even if their counters, dates or ads differ."""
    prose = [block for block in page.blocks if _is_prose(block)]
    distinctive = [
        block for block in prose if len(block.text) >= MIN_DISTINCTIVE_CHARS
    ] or prose
    return sum(block.token for block in distinctive) % (1 << 63)


def _deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Return the ``tokens`` of each page, deduplicated by host and fingerprint (``witness``).

    Without deduplication, a heavily duplicated article would be mistaken for template text.
    """
    tokens_type = pa.list_(pa.struct(dict.fromkeys(TOKEN_FIELDS, pa.int64())))

    def tokenize(batches: Batches) -> Batches:
        for batch in slices(batches, column="html"):
            fingerprints, tokens = [], []
            for page in map(Page, batch["html"].to_pylist()):
                fingerprints.append(_page_fingerprint(page))
                tokens.append(_tokens(page))
            columns = [
                batch["host"],
                pa.array(fingerprints),
                pa.array(tokens, tokens_type),
            ]
            yield pa.record_batch(columns, ["host", "witness", "tokens"])

    fields = ", ".join(f"{name} long" for name in TOKEN_FIELDS)
    pages_with_host = pages.select(_host(), _html()).filter(isnotnull("host"))
    return (
        map_batches(
            pages_with_host,
            tokenize,
            f"host string, witness long, tokens array<struct<{fields}>>",
        )
        .groupBy("host", "witness")
        .agg(min_by("tokens", xxhash64("tokens")).alias("tokens"))
    )


def _build_occurrence_vectors(
    unique_pages: DataFrame, support: SupportThreshold
) -> DataFrame:
    """Return one row per host and token, with the hash of its occurrence vector as ``class_id``."""
    page_counts = unique_pages.groupBy("host").agg(count("*").alias("host_pages"))
    tokens = (
        unique_pages.select("host", "witness", inline("tokens"))
        .groupBy("host", "token")
        .agg(
            bit_xor(xxhash64("witness", "times")).alias("class_id"),
            count("*").alias("pages"),
            F.sum("times").alias("times"),
            *[F.max(name).alias(name) for name in ("parent", "slot", "chars")],
        )
    )
    min_pages = greatest(
        lit(support.least_pages), support.least_share * col("host_pages")
    )
    return lookup(tokens, page_counts, "host").withColumn(
        "is_frequent", col("pages") >= min_pages
    )


def _find_valid_classes(
    unique_pages: DataFrame, frequent_tokens: DataFrame, support: SupportThreshold
) -> DataFrame:
    """Group frequent tokens by occurrence vector and keep the ordered, properly nested classes."""
    members = frequent_tokens.select("host", "token", "class_id")
    ordered_tokens = sort_array(collect_list(struct("position", "token")))["token"]
    order_checks = (
        unique_pages.select("host", "witness", inline("tokens"))
        .join(members, ["host", "token"])
        .groupBy("host", "witness", "class_id")
        .agg(xxhash64(ordered_tokens).alias("sequence"))
        .groupBy("host", "class_id")
        .agg((F.min("sequence") == F.max("sequence")).alias("is_ordered"))
    )
    is_text = isnotnull("slot")
    in_parent_class = col("outer_class") == col("class_id")
    enclosing_class = when(~is_text & ~in_parent_class, col("outer_class"))
    is_constant = is_text & (
        in_parent_class | (col("pages") >= support.least_pages_among_varying)
    )
    return (
        frequent_tokens.join(
            members.toDF("host", "parent", "outer_class"), ["host", "parent"], "left"
        )
        .groupBy("host", "class_id")
        .agg(
            F.max("pages").alias("pages"),
            count("*").alias("n_tokens"),
            collect_set(enclosing_class).alias("outer_classes"),
            collect_set(when(~is_text, col("token"))).alias("roles"),
            collect_set(when(is_constant, col("token"))).alias("constants"),
        )
        .join(order_checks, ["host", "class_id"])
        .filter(
            "is_ordered AND size(outer_classes) <= 1 AND n_tokens > 1 AND size(roles) > 0"
        )
        .withColumn("parent_class_id", get("outer_classes", 0))
        .select("host", "class_id", "parent_class_id", "pages", "roles", "constants")
    )


@dataclass(frozen=True)
class Templates:
    """The inferred template of each host.

    ``classes`` holds the valid classes as a tree linked by ``parent_class_id``, each with its
    element ``roles`` and text ``constants``. ``slots`` has one row per role containing non-template
    prose, with ``yield_chars``: the average number of characters of distinct prose per element.
    """

    classes: DataFrame
    slots: DataFrame

    def extract(self, pages: DataFrame) -> DataFrame:
        """Return ``page_id``, ``url`` and main ``text``, including for pages unseen during inference.

        Spark broadcasts the templates if they are small, and otherwise splits skewed hosts.
        """
        host_templates = materialize_to_parquet(
            self.classes.select("host", "constants")
            .unionByName(self.slots, allowMissingColumns=True)
            .groupBy("host")
            .agg(
                flatten(collect_list("constants")).alias("constants"),
                expr(
                    "collect_list(struct(slot, yield_chars)) FILTER (WHERE slot IS NOT NULL)"
                ),
            )
            .toDF("host", "constants", "yields")
            .withColumn("yields", map_from_entries("yields"))
        )

        def extract_batches(batches: Batches) -> Batches:
            for batch in slices(batches, column="html"):
                columns = (
                    batch[name].to_pylist() for name in ("html", "constants", "yields")
                )
                texts = [
                    extract_page_text(
                        Page(source),
                        set(constants or ()),
                        dict(avg_chars_by_role or ()),
                    )
                    for source, constants, avg_chars_by_role in zip(*columns)
                ]
                yield batch.select(["page_id", "url"]).append_column(
                    "text", pa.array(texts)
                )

        id_columns = col("page_id").cast("long"), col("url").cast("string")
        joined_df = pages.select(*id_columns, _host(), _html()).join(
            host_templates, "host", "left"
        )
        return map_batches(
            joined_df, extract_batches, "page_id long, url string, text string"
        )


def infer_templates(
    pages: DataFrame, support: SupportThreshold = SupportThreshold()
) -> Templates:
    """Infer a template for each host from the ``url`` and ``html`` of all its pages."""
    unique_pages = materialize_to_parquet(_deduplicate_pages(pages))
    tokens = materialize_to_parquet(_build_occurrence_vectors(unique_pages, support))
    frequent_tokens = materialize_to_parquet(
        tokens.filter("is_frequent").hint("rebalance")
    )
    classes = materialize_to_parquet(
        _find_valid_classes(unique_pages, frequent_tokens, support)
    )
    constants = classes.select("host", explode("constants").alias("token"))
    non_template_chars = (
        join_null_safe(
            tokens.filter("chars > 0"), constants, ["host", "token"], "left_anti"
        )
        .groupBy("host", "slot")
        .agg(F.sum("chars").alias("chars"))
    )
    slots = (
        frequent_tokens.filter(isnull("slot"))
        .select("host", col("token").alias("slot"), "times")
        .join(non_template_chars, ["host", "slot"])
        .select("host", "slot", (col("chars") / col("times")).alias("yield_chars"))
    )
    return Templates(classes, slots)


def _find_main_content_slot(
    chars_by_slot: Mapping[Element, int], avg_chars_by_role: Mapping[int, float]
) -> Element:
    """Return the slot with the most prose by host average, falling back to this page's count."""

    def score_slot(slot: Element) -> tuple[float, int]:
        has_title = slot.holds_title and slot.parent is not None
        return (
            avg_chars_by_role.get(slot.role, chars_by_slot[slot]) * (1 + has_title),
            chars_by_slot[slot],
        )

    article_slots = [
        slot for slot in chars_by_slot if slot.article and slot.article.holds_title
    ]
    return max(article_slots or chars_by_slot, key=score_slot)


def _find_article_roots(
    main_slot: Element, chars_by_slot: Mapping[Element, int]
) -> set[Element]:
    """Return the root elements of the full article, since the main slot may be just one section."""
    if main_slot.article:
        return {main_slot.article}
    is_section = main_slot.is_repeated and (
        main_slot.is_named or main_slot.tag == "section"
    )
    if is_section or main_slot.parent and main_slot.parent.is_story:
        return {main_slot.parent}
    if main_slot.holds_title:
        return {main_slot}
    if (
        main_slot.is_repeated
        and main_slot.parent.parent
        and main_slot.parent in chars_by_slot
    ):
        return {main_slot.parent}
    return {
        slot
        for slot in chars_by_slot
        if slot.role == main_slot.role
        and 4 * chars_by_slot[slot] >= chars_by_slot[main_slot]
    }


def _find_boilerplate_containers(
    page: Page, constants: Set[int], main_slot: Element
) -> set[Element]:
    """Return containers with template text, such as labelled ads, except the main slot and its ancestors."""
    ancestor_roles, element = set(), main_slot
    while element:
        ancestor_roles.add(element.role)
        element = element.parent
    template_slots = (
        block.element.slot for block in page.blocks if block.token in constants
    )
    containers = {
        slot if slot.child_roles or not slot.parent else slot.parent
        for slot in template_slots
    }
    return {
        slot
        for slot in containers
        if slot.role not in ancestor_roles and not slot.holds_title
    }


def extract_page_text(
    page: Page, constants: Set[int], avg_chars_by_role: Mapping[int, float]
) -> str:
    """Return the page's article text, including the headline and excluding link lists."""
    blocks = [
        block
        for block in page.blocks
        if block.token not in constants
        or block.element.tag == "h1"
        and block.element.article
    ]
    chars_by_slot = Counter()
    for block in filter(_is_prose, blocks):
        chars_by_slot[block.element.slot] += len(block.text)
    if not chars_by_slot:
        return ""
    main_slot = _find_main_content_slot(chars_by_slot, avg_chars_by_role)
    roots = _find_article_roots(main_slot, chars_by_slot)
    boilerplate = _find_boilerplate_containers(page, constants, main_slot)
    article_elements = set(roots)
    for element in page.elements:
        if element.parent in article_elements and element not in boilerplate:
            article_elements.add(element)

    def is_article_text(block: Block) -> bool:
        element = block.element
        if element.purpose == Purpose.HEADER:
            return element.tag in HEADING_TAGS and page.elements[0] not in roots
        allows_links = element.tag == "p" or element.tag in HEADING_TAGS
        return element.purpose == Purpose.CONTENT and (
            allows_links or not block.is_link
        )

    article_blocks = [
        block
        for block in blocks
        if block.element in article_elements and is_article_text(block)
    ]
    if article_blocks and all(block.element.tag != "h1" for block in article_blocks):
        preceding_blocks = (
            b
            for b in blocks
            if b.position < article_blocks[0].position and _is_prose(b)
        )
        article_blocks[:0] = [
            block for block in preceding_blocks if block.element.tag == "h1"
        ][-1:]
    return " ".join(block.text for block in article_blocks)


def extract_main_text(
    pages: DataFrame, support: SupportThreshold = SupportThreshold()
) -> DataFrame:
    """Infer templates from ``pages`` and return each page's ``page_id``, ``url`` and ``text``.

    Character references are decoded and whitespace is collapsed to single spaces. Every input row
    produces one output row, including null ids and duplicates. Null or empty ``html`` produces
    empty text, and a page whose ``url`` has no host is processed without a template. Ties between
    slots resolve to the first. Long pages are not truncated, and other columns are ignored.
    """
    return infer_templates(pages, support).extract(pages)
