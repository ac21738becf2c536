"""Main-text extraction by inferring each host's template from equivalence classes (Arasu and Garcia-Molina, 2003).

1. Group tokens with the same occurrence vector (their count in each of a host's pages) into equivalence classes.
   Large, frequent classes are unlikely to occur by chance, so they are assumed to come from a template.
2. Validate the classes. A class is valid if its tokens always appear in the same order and it nests within the gaps of
   the other classes. The valid classes form the host's template, and the gaps between their tokens are its slots.
3. Aggregate text statistics per host and slot. These identify the template element that contains the article, and the
   slots within it that contain only links or rotate through a few repeated texts.
4. Extract the text in the remaining slots as the page's main text.

Pages are processed individually and host-level statistics use partial aggregation, so skewed hosts need no special
handling.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sharetide.llm.columns import text_or_empty
from sharetide.llm.html_tokens import CLOSE, OPEN, TEXT, Token, is_container, tokenize
from sharetide.llm.staging import stage
from sharetide.llm.words import configure_arrow_batch_size
from sharetide.operators.groups import join_lookup

_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?([^/?#:]*)"
)
# Duplicate articles also share text, so text must appear in at least this many pages to count as template text.
_MIN_PAGES_FOR_STATIC_TEXT = 4
_MAX_VIOLATION_RATE = 0.1
_MIN_ARTICLE_SHARE = 0.6
_LINK_DENSITY_THRESHOLD = 0.8
_ROTATING_TEXT_DISTINCT_RATIO = 0.25
_MIN_SLOT_SAMPLES = 8
_PAGE_BATCH_SIZE = 256

# Bit flags for the token properties that template inference needs in addition to the key.
_OPENS, _CLOSES, _IS_TEXT, _CONTAINER, _ARTICLE, _HEADLINE, _HEADING = (
    1 << bit for bit in range(7)
)
_OUTLINE_SCHEMA = "content long, keys array<long>, traits array<int>, chars array<int>, linked array<int>"
_SLOT_VALUES_SCHEMA = "array<struct<slot long, within array<long>, key long, traits int, chars int, linked int>>"

# Maps each template token's key to (class index, position in class, class size).
Template = Mapping[int, tuple[int, int, int]]


class _Outline(NamedTuple):
    """Page structure without the text. Boilerplate has zero ``chars``; ``content`` hashes the non-boilerplate text."""

    content: int
    keys: Sequence[int]
    traits: Sequence[int]
    chars: Sequence[int]
    linked: Sequence[int]


class _Slot(NamedTuple):
    """Text statistics for a slot. ``within`` lists its enclosing template containers, from outermost to the article."""

    slot: int
    within: Sequence[int]
    traits: int
    chars: int
    linked: int
    n_fills: int = 1
    n_texts: int = 1


def extract_main_text(
    pages: DataFrame,
    *,
    min_support: float = 0.1,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, with one block per line and whitespace collapsed.

    A template token must occur in at least two of a host's pages and in at least a ``min_support`` fraction of them.
    Boilerplate such as menus, ads, forms and comments is also detected from its markup. Pages that match no template,
    such as a host's only page, fall back to a single-page template. Pages are parsed in full, and null or textless HTML
    yields an empty string. Pages without a URL are grouped under one host, and pages are deduplicated by text for
    template inference. Ids may be null or duplicated, empty input returns no rows, and other columns are ignored.
    """
    configure_arrow_batch_size(pages.sparkSession)
    df = pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).alias("url"),
        F.xxhash64(
            F.lower(F.regexp_extract(text_or_empty(url_col), _HOST_PATTERN, 1))
        ).alias("host"),
        text_or_empty(html_col).alias("html"),
    )
    parsed_df = df.select(
        "host",
        _apply_row_udf(
            lambda html: _build_outline(tokenize(html)), _OUTLINE_SCHEMA, "html"
        ).alias("outline"),
    )
    deduped_df = parsed_df.groupBy("host", "outline.content").agg(
        F.min("outline").alias("outline")
    )
    outlines = stage(deduped_df.select("host", "outline.*"), "page-outlines")
    templates = stage(_infer_templates(outlines.rows, min_support), "page-templates")
    layouts = stage(
        _infer_layouts(join_lookup(outlines.rows, templates.lookup, ["host"])).join(
            templates.rows, "host"
        ),
        "layouts",
    )
    outlines.discard()
    text = _apply_row_udf(
        _extract_page_text, "string", "html", "classes", "root", "slots"
    )
    return join_lookup(df, layouts.lookup, ["host"], "left").select(
        "page_id", "url", text.alias("text")
    )


def _infer_templates(outlines_df: DataFrame, min_support: float) -> DataFrame:
    """Return each host's valid equivalence ``classes`` as ordered lists of token keys."""
    candidates_df = stage(
        _equivalence_classes(outlines_df, min_support), "page-classes"
    ).rows
    joined_df = join_lookup(
        outlines_df,
        stage(_group_classes_by_host(candidates_df), "page-candidates").lookup,
        ["host"],
    )
    violations_df = joined_df.select(
        "host",
        F.explode(
            _apply_row_udf(_find_violations, "array<long>", "classes", "keys")
        ).alias("head"),
    )
    violation_counts_df = candidates_df.join(
        violations_df.groupBy("host", "head").count(), ["host", "head"], "left"
    ).fillna({"count": 0})
    return _group_classes_by_host(
        violation_counts_df.where(
            F.col("count") <= _MAX_VIOLATION_RATE * F.col("support")
        )
    )


def _equivalence_classes(outlines_df: DataFrame, min_support: float) -> DataFrame:
    """Find large, frequent equivalence classes. Their size per host is bounded by tokens per page / ``min_support``."""
    counts = _apply_row_udf(
        _count_occurrences,
        "array<struct<key long, is_text boolean, n int, first int>>",
        "keys",
        "traits",
    )
    tokens_df = (
        outlines_df.select("host", "content", F.inline(counts))
        .groupBy("host", "key", "is_text")
        .agg(
            F.count("*").alias("support"),
            F.bit_xor(F.xxhash64("content", "n")).alias("vector"),
            F.sum("first").alias("order"),
        )
    )
    repeated_df = tokens_df.where(
        F.col("support")
        >= F.when(F.col("is_text"), _MIN_PAGES_FOR_STATIC_TEXT).otherwise(2)
    )
    support_df = join_lookup(repeated_df, outlines_df.groupBy("host").count(), ["host"])
    classes_df = (
        support_df.where(F.col("support") >= min_support * F.col("count"))
        .groupBy("host", "support", "vector")
        .agg(
            F.sort_array(F.collect_list(F.struct("order", "key")))
            .getField("key")
            .alias("tokens"),
            F.bool_and("is_text").alias("only_text"),
        )
    )
    return classes_df.where("size(tokens) > 1 AND NOT only_text").selectExpr(
        "host", "support", "tokens", "tokens[0] head"
    )


def _group_classes_by_host(classes: DataFrame) -> DataFrame:
    """Collect each host's classes into one row, sorted by support and then size, both descending."""
    sorted_classes = F.sort_array(
        F.collect_list(F.struct("support", F.size("tokens"), "tokens")), asc=False
    )
    return classes.groupBy("host").agg(
        sorted_classes.getField("tokens").alias("classes")
    )


def _infer_layouts(outlines_df: DataFrame) -> DataFrame:
    """Infer each host's article ``root`` element and the ``slots`` that contain the article text."""

    def extract_slot_values(
        classes: list[list[int]], *outline_fields: Any
    ) -> list[tuple]:
        page = _Outline(*outline_fields)
        return [
            (
                slot,
                ancestors,
                page.keys[i],
                page.traits[i],
                page.chars[i],
                page.linked[i],
            )
            for i, slot, ancestors in _iter_slot_values(page, _build_template(classes))
        ]

    slot_values_df = outlines_df.select(
        "host",
        F.inline(
            _apply_row_udf(
                extract_slot_values, _SLOT_VALUES_SCHEMA, "classes", *_Outline._fields
            )
        ),
    )
    slot_stats_df = slot_values_df.groupBy("host", "slot").agg(
        F.max("within").alias("within"),
        F.bit_and("traits").alias("traits"),
        F.sum("chars").alias("chars"),
        F.sum("linked").alias("linked"),
        F.count("*").alias("n_fills"),
        F.approx_count_distinct("key", 0.1).alias("n_texts"),
    )
    host_slots_df = slot_stats_df.groupBy("host").agg(
        F.sort_array(F.collect_list(F.struct(*_Slot._fields))).alias("all")
    )
    article = _apply_row_udf(
        lambda rows: _locate_article([_Slot(**row) for row in rows]),
        "root long, slots array<long>",
        "all",
    )
    return host_slots_df.select("host", article.alias("article")).select(
        "host", "article.*"
    )


def _apply_row_udf(func: Callable[..., Any], return_type: str, *columns: str) -> Column:
    """Apply ``func`` to each row in an Arrow UDF, converting only a small batch to Python objects at a time."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @F.arrow_udf(return_type)
    def apply(*arrays: pa.Array) -> pa.Array:
        batches = (
            slice(i, i + _PAGE_BATCH_SIZE)
            for i in range(0, len(arrays[0]), _PAGE_BATCH_SIZE)
        )
        results = (
            map(func, *(_to_pylist(array[batch]) for array in arrays))
            for batch in batches
        )
        return pa.concat_arrays(
            [pa.array(list(values), arrow_type) for values in results]
        )

    return apply.asNondeterministic()(*columns)


def _to_pylist(array: pa.Array) -> list:
    """Convert to a Python list, much faster than ``to_pylist`` for integer lists. Null lists become empty lists."""
    if pa.types.is_list(array.type):
        values = _to_pylist(array.flatten())
        ends = array.value_lengths().fill_null(0).to_numpy().cumsum().tolist()
        return [values[start:end] for start, end in zip([0, *ends], ends)]
    return (
        array.to_numpy().tolist()
        if pa.types.is_integer(array.type) and not array.null_count
        else array.to_pylist()
    )


def _build_outline(tokens: list[Token]) -> _Outline:
    def encode_traits(token: Token) -> int:
        if token.kind == TEXT:
            return (
                _IS_TEXT
                | _HEADLINE * (token.tag == "h1")
                | _HEADING * (token.tag in ("h1", "h2", "h3", "h4"))
            )
        if token.kind == CLOSE:
            return _CLOSES
        return (
            _OPENS
            | _CONTAINER * is_container(token)
            | _ARTICLE * (token.tag == "article")
        )

    content = "\n".join(
        token.text for token in tokens if token.kind == TEXT and not token.furniture
    )
    return _Outline(
        xxhash.xxh3_64_intdigest(content.encode(errors="replace")) >> 1,
        [token.key for token in tokens],
        [encode_traits(token) for token in tokens],
        [0 if token.furniture else len(token.text) for token in tokens],
        [token.linked for token in tokens],
    )


def _count_occurrences(keys: list[int], traits: list[int]) -> list[tuple]:
    first_pos = {key: pos for pos, key in reversed(list(enumerate(keys)))}
    return [
        (key, bool(traits[first_pos[key]] & _IS_TEXT), n, first_pos[key])
        for key, n in Counter(keys).items()
    ]


def _build_template(classes: Iterable[Sequence[int]]) -> Template:
    return {
        key: (class_idx, pos, len(keys))
        for class_idx, keys in enumerate(classes)
        for pos, key in enumerate(keys)
    }


def _find_violations(classes: list[list[int]], keys: list[int]) -> list[int]:
    """Return the first token of each class that is out of order in this page or misnested with a higher-ranked class."""
    template = _build_template(classes)
    invalid_classes = set()
    entries = [template[key] for key in keys if key in template]
    while (
        invalid_idx := _first_violation(
            entry for entry in entries if entry[0] not in invalid_classes
        )
    ) is not None:
        invalid_classes.add(invalid_idx)
    return [classes[class_idx][0] for class_idx in invalid_classes]


def _first_violation(entries: Iterable[tuple[int, int, int]]) -> int | None:
    expected_pos: dict[int, int] = {}
    for class_idx, pos, size in entries:
        if pos != expected_pos.get(class_idx, 0):
            return class_idx
        if pos and (innermost := next(reversed(expected_pos))) != class_idx:
            return max(innermost, class_idx)
        expected_pos[class_idx] = pos + 1
        if pos + 1 == size:
            del expected_pos[class_idx]
    return None


def _iter_slot_values(
    page: _Outline, template: Template
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield (token index, slot, enclosing containers) for each text block that is neither template nor boilerplate.

    A slot is identified by the key of the most recent token in the innermost open class.
    """
    open_slots: dict[int, int] = {}
    open_elements: list[int] = []
    for i, (key, traits) in enumerate(zip(page.keys, page.traits, strict=True)):
        if traits & _OPENS:
            open_elements.append(i)
        elif traits & _CLOSES:
            open_elements.pop()
        if key in template:
            class_idx, pos, size = template[key]
            open_slots[class_idx] = key
            if pos + 1 == size:
                del open_slots[class_idx]
        elif page.chars[i] and open_slots:
            ancestors = [
                j
                for j in open_elements
                if page.traits[j] & _CONTAINER and page.keys[j] in template
            ]
            depth = max(
                (n + 1 for n, j in enumerate(ancestors) if page.traits[j] & _ARTICLE),
                default=len(ancestors),
            )
            yield i, next(reversed(open_slots.values())), [
                page.keys[j] for j in ancestors[:depth]
            ]


def _locate_article(slots: list[_Slot]) -> tuple[int | None, list[int]]:
    """Return the innermost container with most of the non-link text, and its slots that contain article content.

    If the container has no headline, the nearest headline outside it is also included.
    """
    non_link_chars = {slot.slot: slot.chars - slot.linked for slot in slots}
    container_chars: Counter = Counter()
    for slot in slots:
        container_chars.update(
            dict.fromkeys(enumerate(slot.within), non_link_chars[slot.slot])
        )
    min_chars = _MIN_ARTICLE_SHARE * sum(non_link_chars.values())
    _, root = max(
        (
            element
            for element, chars in container_chars.items()
            if chars >= min_chars > 0
        ),
        default=(0, None),
    )
    candidate_slots = [slot for slot in slots if root in slot.within]
    if not candidate_slots:
        return None, []
    body = max(candidate_slots, key=lambda slot: non_link_chars[slot.slot])

    def is_article_content(slot: _Slot) -> bool:
        if slot is body or slot.traits & _HEADING or slot.n_fills < _MIN_SLOT_SAMPLES:
            return True
        is_rotating_text = (
            slot.n_texts / slot.n_fills
            < _ROTATING_TEXT_DISTINCT_RATIO * body.n_texts / body.n_fills
        )
        return (
            not is_rotating_text and slot.linked < _LINK_DENSITY_THRESHOLD * slot.chars
        )

    headlines = [
        slot for slot in slots if slot.traits & _HEADLINE and slot.linked < slot.chars
    ]
    if headlines and not any(slot.traits & _HEADLINE for slot in candidate_slots):
        candidate_slots.append(
            max(headlines, key=lambda slot: len(set(slot.within) & set(body.within)))
        )
    return root, [slot.slot for slot in candidate_slots if is_article_content(slot)]


def _extract_page_text(
    html: str, classes: list[list[int]], root: int | None, slots: list[int]
) -> str:
    tokens = tokenize(html)
    page = _build_outline(tokens)
    template = _build_template(classes)
    if root in page.keys:
        slot_values = list(_iter_slot_values(page, template))
    else:
        slot_values = [
            value
            for value in _iter_slot_values(page, _single_page_template(tokens))
            if page.keys[value[0]] not in template
        ]
        _, slots = _locate_article(_single_page_slots(page, slot_values))
    article_slots = set(slots)
    return "\n".join(
        tokens[i].text for i, slot, _ in slot_values if slot in article_slots
    )


def _single_page_template(tokens: list[Token]) -> Template:
    """Build a fallback template from one page, with a class for each distinct pair of opening and closing tags."""
    classes, open_tags = set(), []
    for token in tokens:
        if token.kind == OPEN:
            open_tags.append(token.key)
        elif token.kind == CLOSE:
            classes.add((open_tags.pop(), token.key))
    return _build_template(classes)


def _single_page_slots(
    page: _Outline, slot_values: list[tuple[int, int, list[int]]]
) -> list[_Slot]:
    indices_by_slot = defaultdict(list)
    ancestors_by_slot = {}
    for i, slot, ancestors in slot_values:
        indices_by_slot[slot].append(i)
        ancestors_by_slot[slot] = ancestors
    totals = {
        slot: [sum(counts[i] for i in indices) for counts in (page.chars, page.linked)]
        for slot, indices in indices_by_slot.items()
    }
    return [
        _Slot(slot, ancestors_by_slot[slot], page.traits[indices[0]], *totals[slot])
        for slot, indices in indices_by_slot.items()
    ]
