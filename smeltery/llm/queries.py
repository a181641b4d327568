"""Query entry points for the corpus operators, each taking a Spark session and an input directory.

A query runs its operator with standard parameters over a full input table and summarizes large
outputs, such as texts and token ids, as counts and SHA-256 digests.

Where a query can be expressed in SQL, ``NAME_SQL`` holds the DuckDB equivalent, which reads from
views named after the inputs.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.bpe import round_trip
from smeltery.llm.decontamination import find_contamination
from smeltery.llm.licenses import scan_licenses
from smeltery.llm.line_dedup import remove_repeated_lines
from smeltery.llm.minhash import find_near_duplicates
from smeltery.llm.quality import COUNT_COLUMNS, evaluate_quality
from smeltery.llm.substring_dedup import remove_repeated_passages
from smeltery.llm.suffix_dedup import remove_repeated_bytes
from smeltery.llm.token_counts import count_tokens
from smeltery.llm.warc import read_archives, resolve_revisits, write_archives
from smeltery.session import new_scratch_path, repartition_to_cores
from smeltery.sources.inputs import read_raw_input

CONTEXT_TOKENS = 2048

_LOWER_ASCII = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_NOT_SPACE = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _word_windows_sql(table: str, size: int | str, count: str) -> str:
    """Build a subquery of ``count`` n-grams per row's ``words``, with ``start`` and ``text``."""
    return f"""(
        SELECT * EXCLUDE words, unnest(range({count})) AS start,
            unnest([array_to_string(words[i + 1 : i + {size}], ' ') FOR i IN range({count})])
                AS text
        FROM {table})"""


def line_deduplication(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the removed lines."""
    return remove_repeated_lines(_read_documents(spark, input_dir))


def suffix_deduplication(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring and summarize the result for each document."""
    docs = _read_documents(spark, input_dir).withColumn("n_bytes", _byte_count("text"))
    return remove_repeated_bytes(docs).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - _byte_count("kept_bytes")).alias("n_removed"),
        _element_count("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's quality metrics, perplexity, language bounds and pass/fail result."""
    return evaluate_quality(_read_documents(spark, input_dir, "lang")).select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "log_perplexity",
        "band_lower",
        "band_upper",
    )


def token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    return count_tokens(_read_documents(spark, input_dir)).select(
        "doc_id",
        _byte_count("text").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_contamination(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    benchmark = read_raw_input(spark, input_dir, "benchmark")
    return find_contamination(_read_documents(spark, input_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _element_count("items").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = f"""
    WITH docs AS (
        SELECT doc_id, regexp_extract_all({_LOWER_ASCII}, {_ALPHANUMERIC}) AS words FROM documents),
    items AS (
        SELECT CAST(item_id AS VARCHAR) AS item,
            regexp_extract_all({_LOWER_ASCII}, {_ALPHANUMERIC}) AS words, least(len(words), 13) AS n
        FROM benchmark WHERE n > 0),
    sized AS (SELECT *, unnest((SELECT list(DISTINCT n) FROM items)) AS n FROM docs),
    hits AS (
        SELECT doc_id, item, unnest(range(seen.start, seen.start + n)) AS word
        FROM {_word_windows_sql("sized", "n", "len(words) - n + 1")} seen
        JOIN {_word_windows_sql("items", "n", "len(words) - n + 1")} USING (text, n))
    SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
        n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, n_words"""


def substring_deduplication(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping first occurrences, and summarize each document."""
    text = F.coalesce("text", F.lit(""))
    normalized_text = F.trim(
        F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_repeated_passages(_read_documents(spark, input_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUPLICATION_SQL = f"""
    WITH docs AS (SELECT doc_id, regexp_extract_all(text, {_NOT_SPACE}) AS words FROM documents),
    copies AS (
        FROM {_word_windows_sql("docs", 20, "len(words) - 19")}
        QUALIFY row_number() OVER (PARTITION BY text ORDER BY doc_id, start) > 1),
    removed AS (
        SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS start, true AS goes FROM copies)
    SELECT doc_id, count(text) AS n_words, count(goes) AS n_removed,
        sha256(coalesce(string_agg(text, ' ' ORDER BY start) FILTER (goes IS NULL), ''))
            AS kept_sha256
    FROM (SELECT doc_id FROM docs)
    LEFT JOIN {_word_windows_sql("docs", 1, "len(words)")} USING (doc_id)
    LEFT JOIN removed USING (doc_id, start)
    GROUP BY doc_id"""


def bpe_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return round_trip(_read_documents(spark, input_dir)).select(
        "doc_id",
        _element_count("ids").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's declared licenses and the most restrictive one."""
    docs = read_raw_input(spark, input_dir, "documents")
    return scan_licenses(docs).select(
        "doc_id", "licenses", "license", "license_category"
    )


def near_duplicates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster near duplicates using four-word shingles and flag the documents to keep."""
    return find_near_duplicates(
        _read_documents(spark, input_dir), shingle_words=4
    ).drop("text")


NEAR_DUPLICATES_SQL = f"""
    WITH RECURSIVE docs AS (
        SELECT doc_id, regexp_extract_all({_LOWER_ASCII}, {_NOT_SPACE}) AS words FROM documents),
    sets AS (
        SELECT doc_id, text, count(*) OVER (PARTITION BY doc_id) AS size
        FROM {_word_windows_sql("docs", 4, "greatest(len(words) - 3, sign(len(words)))")}
        GROUP BY doc_id, text),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM sets a JOIN sets b USING (text)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))),
    reached(origin, doc_id) AS (
        SELECT doc_id, doc_id FROM docs
        UNION SELECT origin, other FROM reached JOIN links USING (doc_id))
    SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(origin) AS component_id,
        doc_id = component_id AS kept
    FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sets) USING (doc_id)
    GROUP BY doc_id"""


def archive_round_trip(spark: SparkSession, input_dir: str) -> DataFrame:
    """Write the pages to scratch WARC archives, read them back and resolve revisit records."""
    archive_dir = new_scratch_path(spark, "warc")
    write_archives(read_raw_input(spark, input_dir, "pages"), archive_dir)
    return resolve_revisits(read_archives(spark, archive_dir))


ARCHIVE_ROUND_TRIP_SQL = """
    SELECT page_id, payload_bytes, payload_digest,
        if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
            sha256(coalesce(html, '')) AS payload_digest,
            if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL)
                AS refers_to
        FROM pages)"""


def _read_documents(spark: SparkSession, input_dir: str, *extra_cols: str) -> DataFrame:
    return repartition_to_cores(
        read_raw_input(spark, input_dir, "documents").select(
            "doc_id", "text", *extra_cols
        )
    )


def _byte_count(column: str) -> Column:
    return F.zeroifnull(F.octet_length(column)).cast("bigint")


def _element_count(column: str) -> Column:
    return F.size(column).cast("bigint")
