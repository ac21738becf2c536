"""Personal data by bootstrapped contextual extraction, in built-in functions only.

Checked regular expressions give the seeds: e-mail addresses, IPv4 addresses, card and phone numbers. The words around
each identifier-like token are its lexical patterns, such as ``reach me _``. Patterns and the identifiers that fill
them form a graph, which is scored in turns: a pattern by how surely its fillers are personal data, and an unseen
identifier by the patterns that it fills. Confident identifiers then count as evidence for their other patterns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetide.llm.columns import (
    prefix_scan,
    passthrough_columns,
    count_at_most,
    let,
    restore_columns,
    text_or_empty,
)
from sharetide.llm.staging import StagedTable, stage
from sharetide.operators.groups import join_lookup

# Possessive loops and look-behinds keep these linear in time and constant in stack on very long runs.
_EMAIL_PATTERN = r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_EMAIL_START_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))"
_IP_PATTERN = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
_PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"
_OCTET_PATTERN = r"^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"
_TOKEN_PATTERN = (
    r"[+(]?[0-9](?:(?:\)[ -]?| \(|[ .-])?[0-9]){1,39}+(?![\pL\pM\pN_@]|[.-]\pL)"
    r"|@?[\pL\pM\pN_]++(?:[.@%+/-][\pL\pM\pN_]++)*+"
)
_DIGIT_OR_AT_PATTERN = "[0-9@]"
_MIN_IDENTIFIER_LENGTH = 6
DISCOVERED_KIND = "identifier"
_SPANS_SCHEMA = "array<struct<start int, rank int, end int, kind string, value string, confidence double>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """How readily patterns are believed.

    A pattern's confidence is its known identifiers over all its fillers plus one. Every occurrence of an ordinary word
    counts against it in full, and every identifier, as far as it is unknown, by ``unknown_weight``. Identifiers count
    once however often they are copied. What a pattern discovers is believed ``damping`` times as much as the pattern.
    """

    iterations: int = 4
    min_support: int = 3
    min_confidence: float = 0.7
    unknown_weight: float = 0.1
    damping: float = 0.9


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card(value: Column) -> Column:
    def passes_luhn(from_right: Column) -> Column:
        def term(place: Column) -> Column:
            digit = F.substring(from_right, place, F.lit(1))
            return (
                F.when(place % 2 == 0, F.translate(digit, "0123456789", "0246813579"))
                .otherwise(digit)
                .cast("int")
            )

        total = F.aggregate(
            F.sequence(F.lit(1), F.length(from_right)),
            F.lit(0),
            lambda so_far, i: so_far + term(i),
        )
        return F.when(F.length(from_right).between(14, 19), total % 10 == 0).otherwise(
            False
        )

    return let(F.reverse(_extract_digits(value)), passes_luhn)


_SEED_DETECTORS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (_EMAIL_START_PATTERN + _EMAIL_PATTERN, lambda value: F.lit(True)),
    "ip": (
        _IP_PATTERN,
        lambda value: F.forall(
            F.split(value, r"\."), lambda part: part.rlike(_OCTET_PATTERN)
        ),
    ),
    "card": (_CARD_PATTERN, _is_card),
    "phone": (
        _PHONE_PATTERN,
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
}
SEED_KINDS = tuple(_SEED_DETECTORS)


def find_pii(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    *,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Per row the columns ``keep`` and ``pii``: spans with ``kind``, ``start``, ``end``, ``value`` and ``confidence``.

    Positions are code points from 0, the end exclusive. Spans are ordered by start and then by kind, `SEED_KINDS`
    before `DISCOVERED`. Seeds of different kinds may overlap, and a discovered span overlaps none. Whole texts are
    searched; a null or empty one has no spans. Ids may be null or repeated, repeated rows get the same spans, and an
    empty table gives no rows. A kept column called ``pii`` is replaced, and all others are ignored.
    """
    kept = docs.select(*keep)
    rows = docs.select(*keep, text_or_empty(text_col)).toDF(
        *passthrough_columns(kept), "text"
    )
    found = stage(_extract_seeds_and_mentions(rows), "pii-mentions").rows
    mentions = found.select("row", F.inline("mentions"))
    discovered = _discover_identifiers(mentions, rows.select("text"), bootstrap)

    spans = F.coalesce("seeds", F.array().cast(_SPANS_SCHEMA))
    if discovered is not None:
        added = join_lookup(mentions.filter("NOT seed"), discovered.lookup, ["value"])
        span = _build_span(
            F.col("start"),
            F.col("end"),
            F.col("value"),
            DISCOVERED_KIND,
            F.col("confidence"),
        )
        found = found.join(
            added.groupBy("row").agg(F.collect_list(span).alias("added")), "row", "left"
        )
        spans = F.concat(spans, F.coalesce("added", F.array().cast(_SPANS_SCHEMA)))
    return restore_columns(
        found,
        kept,
        pii=F.transform(F.sort_array(spans), lambda each: each.dropFields("rank")),
    )


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span of `find_pii` replaced by its kind, like ``<email>``. Overlapping spans merge."""

    def advance(done: Column, span: Column) -> Column:
        between = F.substring(text, done["end"] + 1, span["start"] - done["end"])
        added = F.when(
            span["start"] >= done["end"],
            F.format_string("%s<%s>", between, span["kind"]),
        ).otherwise("")
        return F.struct(
            F.concat(done["text"], added).alias("text"),
            F.greatest(done["end"], span["end"]).alias("end"),
        )

    def finish(done: Column) -> Column:
        return F.concat(done["text"], F.substr(text, done["end"] + 1))

    return F.aggregate(
        spans,
        F.struct(F.lit(""), F.lit(0)).cast("struct<text string, end int>"),
        advance,
        finish,
    )


def _find_matches(pattern: str) -> Column:
    """The leftmost non-overlapping matches in ``text``, placed by adding up their lengths and those of the gaps."""

    def placed(values: Column) -> Column:
        gaps = F.slice(F.split("text", pattern), 1, F.size(values))
        return F.zip_with(
            values,
            prefix_scan(
                F.zip_with(
                    gaps, values, lambda gap, value: F.length(gap) + F.length(value)
                )
            ),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(F.regexp_extract_all("text", F.lit(pattern), 0), placed)


def _build_span(
    start: Column, end: Column, value: Column, kind: str, confidence: Column
) -> Column:
    rank = (*SEED_KINDS, DISCOVERED_KIND).index(kind)
    fields = dict(
        start=start,
        rank=F.lit(rank),
        end=end,
        kind=F.lit(kind),
        value=value,
        confidence=confidence,
    )
    return F.struct(*[field.alias(name) for name, field in fields.items()])


def _seed_spans(kind: str) -> Column:
    pattern, is_valid = _SEED_DETECTORS[kind]
    valid = F.filter(_find_matches(pattern), lambda match: is_valid(match["value"]))
    return F.transform(
        valid,
        lambda match: _build_span(
            match["start"], match["end"], match["value"], kind, F.lit(1.0)
        ),
    )


def _is_identifier(token: Column) -> Column:
    return (F.length(token) >= _MIN_IDENTIFIER_LENGTH) & token.rlike(
        _DIGIT_OR_AT_PATTERN
    )


def _context_windows(words: Column) -> Column:
    """Each of the ``words`` as ``w2``, between its neighbours ``w0`` to ``w4``. They are empty beyond the text."""
    padding = F.array(F.lit(""), F.lit(""))
    padded = F.concat(padding, words, padding)
    return F.arrays_zip(
        *[
            F.slice(padded, place + 1, F.size(words)).alias(f"w{place}")
            for place in range(5)
        ]
    )


def _context_pattern_hashes(word: Callable[[str], Column]) -> Column:
    """The hashes of a token's patterns: the word before it, the two before it, and the two after it."""
    shapes = (["w1"], ["w0", "w1"], ["w3", "w4"])
    return F.array(
        *[
            F.xxhash64(F.lit(number), *map(word, shape))
            for number, shape in enumerate(shapes)
        ]
    )


def _extract_seeds_and_mentions(rows: DataFrame) -> DataFrame:
    """Replace each row's ``text`` by its ``seeds`` and its ``mentions``: identifier-like tokens and their patterns."""

    def mentions(bound: Column) -> Column:
        def mention(token: Column, context: Column) -> Column:
            covered_to = F.get(
                bound["reach"], count_at_most(bound["starts"], token["end"] - 1) - 1
            )
            is_seed = F.coalesce(covered_to > token["start"], F.lit(False))
            described = token.withField(
                "patterns", _context_pattern_hashes(context.getField)
            ).withField("seed", is_seed)
            return F.when(_is_identifier(token["value"]), described)

        contexts = let(
            F.transform(bound["tokens"], lambda token: F.lower(token["value"])),
            _context_windows,
        )
        return F.array_compact(F.zip_with(bound["tokens"], contexts, mention))

    seeds = F.when(
        F.col("text").rlike(_DIGIT_OR_AT_PATTERN),
        F.sort_array(F.concat(*map(_seed_spans, SEED_KINDS))),
    )
    reach = prefix_scan(F.col("seeds.end"), F.greatest)
    arrays = F.struct(
        _find_matches(_TOKEN_PATTERN).alias("tokens"),
        F.col("seeds.start").alias("starts"),
        reach.alias("reach"),
    )
    found = {
        "mentions": F.when(F.isnotnull("seeds"), let(arrays, mentions)),
        "row": F.monotonically_increasing_id(),
    }
    return rows.withColumn("seeds", seeds).withColumns(found).drop("text")


def _count_non_identifier_matches(texts: DataFrame, patterns: StagedTable) -> DataFrame:
    """How often, in all texts, an ordinary word fills each of the ``patterns``."""
    words = texts.select(
        F.regexp_extract_all(F.lower("text"), F.lit(_TOKEN_PATTERN), 0).alias("words")
    )
    contexts = words.select(F.inline(_context_windows(F.col("words"))))
    filled = contexts.select(
        "w2", F.explode(_context_pattern_hashes(F.col)).alias("pattern")
    )
    lookup = patterns.lookup
    if lookup.n_rows is not None:
        filled = join_lookup(filled, lookup, ["pattern"], "semi")
    counts = filled.groupBy("pattern").agg(
        F.count_if(~_is_identifier(F.col("w2"))).alias("ordinary")
    )
    return patterns.rows.join(counts, "pattern", "left").fillna({"ordinary": 0})


def _discover_identifiers(
    mentions: DataFrame, texts: DataFrame, bootstrap: BootstrapConfig
) -> StagedTable | None:
    """The ``value`` and ``confidence`` of the identifiers that bootstrapping believes in, seeds aside, if any."""
    fillings = mentions.select("value", "seed", F.explode("patterns").alias("pattern"))
    edges = stage(
        fillings.groupBy("pattern", "value").agg(F.bool_or("seed").alias("seed")),
        "pii-edges",
    ).rows
    supported = (
        edges.groupBy("pattern")
        .count()
        .filter(F.col("count") >= bootstrap.min_support)
        .select("pattern")
    )
    patterns = stage(
        _count_non_identifier_matches(texts, stage(supported, "pii-patterns")),
        "pii-fillers",
    )
    graph = stage(join_lookup(edges, patterns.lookup, ["pattern"]), "pii-graph").rows

    discovered = None
    for _ in range(bootstrap.iterations):
        if discovered is None:
            believed = graph.withColumn("confidence", F.lit(None).cast("double"))
        else:
            believed = join_lookup(graph, discovered.lookup, ["value"], "left")
        believed = believed.withColumn(
            "confidence", F.when(F.col("seed"), 1.0).otherwise(F.col("confidence"))
        )
        known = F.sum("confidence")
        score = known / (
            known
            + bootstrap.unknown_weight * (F.count("*") - known)
            + F.max("ordinary")
            + 1
        )
        scores = believed.groupBy("pattern").agg(
            score.alias("score"), F.count("confidence").alias("n")
        )
        trusted = scores.filter(
            (F.col("score") >= bootstrap.min_confidence)
            & (F.col("n") >= bootstrap.min_support)
        )
        extracted = join_lookup(graph.filter("NOT seed"), trusted, ["pattern"]).groupBy(
            "value"
        )
        latest = stage(
            extracted.agg((bootstrap.damping * F.max("score")).alias("confidence")),
            "pii-identifiers",
        )
        if latest.n_rows == (discovered.n_rows if discovered else 0):
            break
        discovered = latest
    return discovered
