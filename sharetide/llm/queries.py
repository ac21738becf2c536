"""Queries that apply the corpus operators to the tables in a data folder, as functions of ``(spark, data_dir)``.

The folder holds ``documents`` (doc_id, text, source), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and
``labels`` (doc_id, toxic). The SQL constants are the equivalent DuckDB queries.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetide.llm.decontamination import with_benchmark_matches
from sharetide.llm.exact_dedup import exact_duplicates
from sharetide.llm.html_templates import extract_main_text
from sharetide.llm.jaccard_join import jaccard_join
from sharetide.llm.licenses import scan_licenses
from sharetide.llm.mixing import mix_sources, temperature_weights
from sharetide.llm.pii import DISCOVERED_KIND, SEED_KINDS, find_pii
from sharetide.llm.token_records import read_token_records, write_token_records
from sharetide.llm.toxicity import ToxicityModel, train_toxicity
from sharetide.llm.warc import read_warc, write_warc
from sharetide.runtime import scratch_folder
from sharetide.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
# Square-root weights downsample the largest sources without heavily oversampling the small ones.
SOURCE_WEIGHTS = temperature_weights(0.5)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def encoded_digests(
    docs: DataFrame,
    *,
    sort_by_id: bool = True,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write ``docs`` as token records (to a scratch folder by default), then read back and summarize each record."""
    spark = docs.sparkSession
    folder = out_dir or scratch_folder(spark, "token-records")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_records(
        docs, folder, tokenizer_path, end_id=EOS_TOKEN_ID, sort_by_id=sort_by_id
    )
    return read_token_records(spark, folder, packed=True).select(
        "doc_id",
        "start",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
        F.lit(folder).alias("folder"),
    )


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's offset in the encoded corpus, its token count and the checksum of its token IDs."""
    return encoded_digests(read_table(spark, data_dir, "documents")).drop("folder")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and maximum similarity."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    matches = F.col("benchmark_matches")
    return with_benchmark_matches(
        docs, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        (F.size(matches) > 0).alias("contaminated"),
        F.size(matches).cast("long").alias("n_items"),
        F.array_join(matches["item_id"].cast("array<string>"), ",").alias("item_ids"),
        F.coalesce(F.array_max(matches["similarity"]), F.lit(0.0)).alias("similarity"),
    )


SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM (FROM shingles JOIN sizes USING (doc_id)) a JOIN (FROM shingles JOIN sizes USING (doc_id)) b USING (shingle)
    WHERE a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes UNION SELECT doc_id, other FROM reach JOIN links ON reached = one
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents directly similar to it."""
    return jaccard_join(read_table(spark, data_dir, "documents")).drop(
        "kept", "text_hash"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's seed span counts by kind, a digest of those spans, and all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("pii", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_pii(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, SEED_KINDS),
        F.sha2(
            format_spans(F.filter("pii", lambda span: span["kind"] != DISCOVERED_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def warc_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read back each record's metadata."""
    folder = scratch_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), folder)
    return read_warc(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license phrase positions, phrase labels, and combined phrase and template labels."""
    scanned_df = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return scanned_df.select("doc_id", "licenses.*").select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one shuffled epoch of the corpus, sampled according to `SOURCE_WEIGHTS`."""
    return mix_sources(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def is_held_out() -> Column:
    """Flag the 20% of document IDs whose labels are held out from training for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the positive labels in the training split. Its negative labels only help estimate the class prior.

    The prior is the positive rate plus its standard error, because underestimating it leads to false negatives.
    """
    train_labels = labels.select("doc_id", "toxic").dropna().filter(~is_held_out())
    is_toxic = F.col("toxic") == 1
    toxic_rate = F.avg(is_toxic.cast("double"))
    prior = min(
        train_labels.agg(
            toxic_rate + F.sqrt(toxic_rate * (1 - toxic_rate) / F.count("*"))
        ).first()[0]
        or 0.0,
        1.0,
    )
    return train_toxicity(docs, train_labels.filter(is_toxic).select("doc_id"), prior)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    scored_df = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW ranked AS (PARTITION BY content ORDER BY n_chars DESC, doc_id NULLS LAST)
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
