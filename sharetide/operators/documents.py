"""Serialize each market's results as one nested JSON document.

A document lists every actor in its market, so it can be too large for a single task. It is therefore stored as a
table of *entries*, one per array element or object member. The entries are numbered in parallel and rendered as
text *fragments* that form the document when concatenated in order.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharetide.conventions import FEATURE_COLUMNS, MARKET_KEYS, Keys
from sharetide.operators.segments import segment_centers

# Maps each container's JSON Pointer to the text that separates it from the previous container, in document order.
_LAYOUT = {
    "/market": '{"market":[',
    "/concentration": '],"concentration":[',
    "/clusters": '],"clusters":{',
    "/clusters/sizes": ',"sizes":{',
    "/clusters/members": '},"members":{',
    "/clusters/centers": '},"centers":[',
    "/net_adds": ']},"net_adds":[',
    "/momentum": '],"momentum":[',
    "/share_shift": '],"share_shift":[',
    "/qc": '],"qc":{',
    "/qc/quarters": ',"quarters":[',
    "/qc/full_coverage_actors": '],"full_coverage_actors":[',
    "/qc/partial_actors": '],"partial_actors":{',
}
_JSON_SUFFIX = "}}}"
_SLOTS = {pointer: slot for slot, pointer in enumerate(_LAYOUT)}
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
_SUMMARY_FIELDS = (
    "quarter",
    "total_subscribers",
    "active_actors",
    "qoq_growth",
    "yoy_growth",
)

CONTAINER_KEYS = ("slot", "segment")
ENTRY_ORDER = ("rank", "label")
FRAGMENT_ORDER = ("slot", "segment", "place")
# Only three lists grow with market size: coverage, segment members and decliners.
ENTRIES_PER_ACTOR = 3


@dataclass(frozen=True)
class MarketResults:
    """The input DataFrames for a document, as returned by the operators of the same names.

    ``segments`` holds feature rows with their ``segment`` and, if they come from a clustering, its ``silhouette``.
    """

    qc_report: DataFrame
    actor_coverage: DataFrame
    momentum: DataFrame
    concentration: DataFrame
    net_adds: DataFrame
    share_shift: DataFrame
    segments: DataFrame


def _json_scalar(value: str | Column) -> Column:
    json_array = F.to_json(F.array(value))
    return json_array.substr(F.lit(2), F.length(json_array) - 2)


def _json_object(*fields: str) -> Column:
    return F.to_json(F.struct(*fields), _KEEP_NULLS_OPTIONS)


def _build_entry(
    pointer: str,
    json: Column,
    *,
    name: Column | None = None,
    rank: str | int = 0,
    label: str = "",
    segment: str = "",
) -> Column:
    """Build an entry for the container at ``pointer``, with numeric ``rank`` and string column ``label`` as sort keys.

    ``name`` is the key of an object member. Segment member lists are nested one level deeper, by the ``segment`` column.
    """
    return F.struct(
        F.lit(_SLOTS[pointer]).alias("slot"),
        (F.col(segment) if segment else F.lit(None)).cast("long").alias("segment"),
        (F.col(rank) if isinstance(rank, str) else F.lit(rank))
        .cast("long")
        .alias("rank"),
        (F.col(label) if label else F.lit("")).alias("label"),
        F.lit(name).cast("string").alias("name"),
        json.alias("json"),
    )


def _member_entries(pointer: str, **columns: str) -> list[Column]:
    return [
        _build_entry(pointer, _json_scalar(c), name=F.lit(name), rank=i)
        for i, (name, c) in enumerate(columns.items())
    ]


def document_entries(
    results: MarketResults,
    *,
    by: Keys = MARKET_KEYS,
    columns: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Build the document entries for all markets. `ENTRY_ORDER` defines their order within a `CONTAINER_KEYS` group."""

    def explode_entries(df: DataFrame, *entry_structs: Column) -> DataFrame:
        return df.select(*by, F.inline(F.array(*entry_structs)))

    segments = results.segments
    has_silhouette = "silhouette" in segments.columns
    silhouette = F.col("silhouette") if has_silhouette else F.lit(None).cast("double")
    # k is 0 for a market without labels, but null for a market that could not be clustered.
    k = F.nullifzero(F.count("segment")) if has_silhouette else F.count("segment")
    cluster_summary = (
        segments.select(*by, "segment", silhouette.alias("silhouette"))
        .distinct()
        .unionByName(results.momentum.select(*by), allowMissingColumns=True)
        .groupBy(*by)
        .agg(k.alias("k"), F.max("silhouette").alias("silhouette"))
    )
    coverage_entry = F.when(
        F.col("coverage") == "full",
        _build_entry("/qc/full_coverage_actors", _json_scalar("actor"), label="actor"),
    ).otherwise(
        _build_entry(
            "/qc/partial_actors",
            _json_scalar("n_rows"),
            name=F.col("actor"),
            label="actor",
        )
    )
    shares_json = _json_object("actor", "share_start", "share_end", "share_delta")
    entry_dfs = [
        explode_entries(
            results.momentum,
            _build_entry("/market", _json_object(*_SUMMARY_FIELDS), label="quarter"),
            _build_entry(
                "/momentum",
                _json_object(*_SUMMARY_FIELDS, "qoq_acceleration"),
                label="quarter",
            ),
            _build_entry("/qc/quarters", _json_scalar("quarter"), label="quarter"),
        ),
        explode_entries(
            results.concentration,
            _build_entry(
                "/concentration",
                _json_object("quarter", "hhi", "cr4", "cr8"),
                label="quarter",
            ),
        ),
        explode_entries(
            results.net_adds,
            _build_entry(
                "/net_adds", _json_object("actor", "net_adds"), rank="position"
            ),
        ),
        explode_entries(
            results.share_shift,
            _build_entry("/share_shift", shares_json, rank="position"),
        ),
        explode_entries(
            cluster_summary,
            *_member_entries("/clusters", k="k", silhouette="silhouette"),
        ),
        explode_entries(
            segment_centers(segments, by=by, columns=columns),
            _build_entry(
                "/clusters/sizes",
                _json_scalar("segment_size"),
                name=F.col("segment"),
                rank="segment",
            ),
            _build_entry("/clusters/centers", _json_object(*columns), rank="segment"),
        ),
        explode_entries(
            segments,
            _build_entry(
                "/clusters/members",
                _json_scalar("actor"),
                label="actor",
                segment="segment",
            ),
        ),
        explode_entries(
            results.qc_report,
            *_member_entries(
                "/qc",
                n_rows="n_rows",
                n_actors="n_actors",
                duplicates="duplicates",
                nulls="null_values",
            ),
        ),
        explode_entries(
            results.actor_coverage.filter(F.col("coverage") != "over"), coverage_entry
        ),
    ]
    return reduce(DataFrame.unionByName, entry_dfs)


def max_document_entries() -> Column:
    """Return an upper bound on a market's `document_entries` row count, based on its quality report row."""
    # Besides the long lists, an actor may be in the share ledger and form its own segment, with a size and a centre.
    per_actor = ENTRIES_PER_ACTOR + 3
    # Each quarter appears in four arrays. Each market has four counts, k, the silhouette and two residuals.
    per_quarter, per_market = 4, 8
    return (
        per_actor * F.col("n_actors") + per_quarter * F.col("n_quarters") + per_market
    )


def document_fragments(entries: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Render entries as ``text`` fragments that form each market's document in `FRAGMENT_ORDER`. Requires ``position``."""

    def build_fragment(
        slot: Column | int,
        segment: Column | None,
        position: Column | int,
        text: Column | str,
    ) -> Column:
        sort_keys = zip(FRAGMENT_ORDER, (slot, segment, position), strict=True)
        return F.struct(
            *[F.lit(value).cast("long").alias(name) for name, value in sort_keys],
            F.lit(text).alias("text"),
        )

    json_key = F.when(F.isnotnull("name"), F.concat(_json_scalar("name"), F.lit(":")))
    prefix = F.concat_ws("", F.when(F.col("position") > 1, ","), json_key)
    entry_fragment = build_fragment(
        F.col("slot"), F.col("segment"), F.col("position"), F.concat(prefix, "json")
    )

    # Each segment's size entry also emits its member list's brackets, and each market's first QC count the JSON skeleton.
    members_slot = _SLOTS["/clusters/members"]
    brackets = [
        build_fragment(members_slot, F.col("rank"), 0, F.concat(prefix, F.lit("["))),
        build_fragment(members_slot, F.col("rank"), 2**63 - 1, "]"),
    ]
    skeleton = [
        build_fragment(slot, None, 0, text)
        for slot, text in enumerate([*_LAYOUT.values(), _JSON_SUFFIX])
    ]
    fragments = (
        F.when(
            F.col("slot") == _SLOTS["/clusters/sizes"],
            F.array(entry_fragment, *brackets),
        )
        .when(
            (F.col("slot") == _SLOTS["/qc"]) & (F.col("position") == 1),
            F.array(entry_fragment, *skeleton),
        )
        .otherwise(F.array(entry_fragment))
    )
    return entries.select(*by, F.inline(fragments))


def document_values(entries: DataFrame, *, by: Keys = MARKET_KEYS) -> DataFrame:
    """Parse and flatten the entries' JSON to one row per number, string or null, with its JSON Pointer as ``path``."""
    escaped_name = F.replace(
        F.replace("name", F.lit("~"), F.lit("~0")), F.lit("/"), F.lit("~1")
    )
    path_token = F.coalesce(escaped_name, (F.col("position") - 1).cast("string"))
    value = F.coalesce("field_value", "parsed")
    is_string = F.schema_of_variant(value) == "STRING"
    return (
        entries.select(
            *by,
            F.concat_ws(
                "/", F.lit(list(_LAYOUT))[F.col("slot")], "segment", path_token
            ).alias("entry"),
            F.parse_json("json").alias("parsed"),
        )
        .select(
            "*",
            F.explode_outer(F.col("parsed").try_cast("map<string,variant>")).alias(
                "field", "field_value"
            ),
        )
        .select(
            *by,
            F.concat_ws("/", "entry", "field").alias("path"),
            F.when(~is_string, value.cast("double")).alias("number_value"),
            F.when(is_string, value.cast("string")).alias("text_value"),
        )
    )
