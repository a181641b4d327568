"""Test the corpus queries and pipeline on sample, edge-case and empty tables."""

import hashlib
import shutil
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from smeltery.llm import queries
from smeltery.llm.vocabulary import default_tokenizer_path
from smeltery.queries import get_reference_sql
from tests.llm import plain
from tests.llm.corpora import index_by_doc_id, generate_overlapping_texts
from tests.support.compare import assert_same_table, sort_rows, collect_sorted_rows

SCHEMAS = {
    queries.line_deduplication: "doc_id:bigint,text:string,n_lines:bigint,n_removed:bigint",
    queries.suffix_deduplication: (
        "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string"
    ),
    queries.quality_verdicts: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
        "n_repeat_words:bigint,base_failed:boolean,kept:boolean"
    ),
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.benchmark_contamination: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,"
        "contaminated:boolean"
    ),
    queries.substring_deduplication: (
        "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string"
    ),
    queries.bpe_round_trip: "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string",
    queries.document_licenses: "doc_id:bigint,licenses:array<string>,license:string",
    queries.near_duplicates: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.archive_round_trip: (
        "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,"
        "refers_to:bigint"
    ),
    corpus_pipeline.run: "doc_id:bigint,n_tokens:bigint,ids:array<int>",
}
QUERIES_WITH_SQL = [query for query in SCHEMAS if get_reference_sql(query)]


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def table(input_dir: str, name: str, *columns: str) -> list[tuple]:
    return collect_sorted_rows(
        pq.read_table(Path(input_dir, f"{name}.parquet"), columns=list(columns))
    )


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return dict(table(sample_dir, "documents", "doc_id", "text"))


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_path())


@pytest.fixture(scope="module")
def no_rows_dir(sample_dir, tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("no-rows")
    for name in ("documents.parquet", "benchmark.parquet", "pages.parquet"):
        pq.write_table(
            pq.read_schema(Path(sample_dir, name)).empty_table(), input_dir / name
        )
    return str(input_dir)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("odd")
    corpus = generate_overlapping_texts(seed=13, count=90)
    ids = range(len(corpus), 0, -1)
    items = [text and text[:150] for text in corpus[::9]]
    tables = {
        "documents": {"doc_id": ids, "text": corpus},
        "pages": {"page_id": ids, "url": corpus, "html": corpus},
        "benchmark": {"item_id": range(len(items)), "text": items},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), input_dir / f"{name}.parquet")
    return str(input_dir)


@pytest.mark.parametrize("query", SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_expected_schema_and_no_rows(spark, no_rows_dir, query):
    result = query(spark, no_rows_dir)
    assert result.schema.simpleString().startswith(f"struct<{SCHEMAS[query]}")
    assert result.collect() == []


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, odd_dir, query):
    connection = duckdb.connect()
    for path in Path(odd_dir).iterdir():
        connection.read_parquet(str(path)).create_view(path.stem)
    expected = connection.sql(get_reference_sql(query)).to_arrow_table()
    assert_same_table(query(spark, odd_dir).toArrow(), expected)


def test_suffix_deduplication(spark, sample_dir, texts):
    assert collect_sorted_rows(queries.suffix_deduplication(spark, sample_dir)) == [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for doc_id, (kept_bytes, spans) in plain.deduplicate_byte_spans(
            texts, 200
        ).items()
    ]


def test_substring_deduplication(spark, sample_dir, texts):
    assert collect_sorted_rows(queries.substring_deduplication(spark, sample_dir)) == [
        (doc_id, *counts, sha256(b" ".join(kept_words)))
        for doc_id, (kept_words, *counts) in plain.deduplicate_word_spans(
            texts, 20
        ).items()
    ]


def test_quality_verdicts_agree_with_held_out_labels(spark, sample_dir, texts):
    results = collect_sorted_rows(queries.quality_verdicts(spark, sample_dir))
    assert [row[:7] for row in results] == [
        (i, *plain.measures(t)) for i, t in texts.items()
    ]
    labels = dict(table(sample_dir, "labels", "doc_id", "quality"))
    high_quality_kept, low_quality_kept = (
        [row[7] for row in results if labels.get(row[0]) == label and not row[6]]
        for label in (1, 0)
    )
    assert sum(high_quality_kept) >= 0.98 * len(high_quality_kept)
    assert sum(low_quality_kept) <= 0.25 * len(low_quality_kept)


def test_token_queries(spark, sample_dir, texts, library):
    ids_by_doc = {
        i: library.encode(text, add_special_tokens=False).ids
        for i, text in texts.items()
    }
    assert collect_sorted_rows(queries.token_counts(spark, sample_dir)) == [
        (i, len(texts[i].encode()), len(ids), len(ids) > 2048)
        for i, ids in ids_by_doc.items()
    ]
    assert collect_sorted_rows(queries.bpe_round_trip(spark, sample_dir)) == [
        (
            i,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(library.decode(ids, False)),
        )
        for i, ids in ids_by_doc.items()
    ]


def test_benchmark_contamination(spark, sample_dir, texts):
    expected = plain.detect_contamination(
        texts, table(sample_dir, "benchmark", "item_id", "text")
    )
    assert collect_sorted_rows(queries.benchmark_contamination(spark, sample_dir)) == [
        (doc_id, n_words, n_hit, len(items), sha256(",".join(items)), contaminated)
        for doc_id, (n_words, n_hit, items, contaminated) in expected.items()
    ]


def test_near_duplicates(spark, sample_dir, texts):
    expected = [
        (doc_id, *cluster)
        for doc_id, cluster in plain.cluster_near_duplicates(texts, 4).items()
    ]
    assert collect_sorted_rows(queries.near_duplicates(spark, sample_dir)) == expected


def test_archive_round_trip(spark, sample_dir):
    expected = plain.expected_warc_records(
        table(sample_dir, "pages", "page_id", "url", "html")
    )
    assert collect_sorted_rows(
        queries.archive_round_trip(spark, sample_dir)
    ) == sort_rows(expected.elements())


def test_pipeline_matches_chained_reference_stages(
    spark, sample_dir, tmp_path, library
):
    # Synthetic duplicates without newlines pass line deduplication, so they exercise the
    # near-duplicate stage that follows it.
    docs = pq.read_table(Path(sample_dir, "documents.parquet"))
    single_line_docs = [
        row | {"doc_id": 10**9 + row["doc_id"], "text": row["text"].replace("\n", " ")}
        for row in docs[:20].to_pylist()
    ]
    docs = pa.concat_tables([docs, pa.Table.from_pylist(single_line_docs, docs.schema)])
    pq.write_table(docs, tmp_path / "documents.parquet")
    shutil.copy(Path(sample_dir, "benchmark.parquet"), tmp_path)
    texts = dict(table(str(tmp_path), "documents", "doc_id", "text"))

    quality_results = index_by_doc_id(
        queries.quality_verdicts(spark, str(tmp_path)), "kept"
    )
    filtered = {
        doc_id: text for doc_id, text in texts.items() if quality_results[doc_id][0]
    }
    line_deduped = {
        doc_id: text
        for doc_id, (text, *_) in plain.lines_left(filtered, 1, 1).items()
        if text
    }
    near_deduped = {
        i: line_deduped[i]
        for i, (*_, kept) in plain.cluster_near_duplicates(line_deduped, 5).items()
        if kept
    }
    contamination = plain.detect_contamination(
        near_deduped, table(sample_dir, "benchmark", "item_id", "text")
    )
    decontaminated = {
        i: near_deduped[i]
        for i, (*_, contaminated) in contamination.items()
        if not contaminated
    }
    assert (
        len(texts)
        > len(filtered)
        > len(line_deduped)
        > len(near_deduped)
        > len(decontaminated)
        > len(texts) / 2
    )
    assert index_by_doc_id(corpus_pipeline.run(spark, str(tmp_path)), "ids") == {
        i: (library.encode(text, add_special_tokens=False).ids,)
        for i, text in decontaminated.items()
    }


def test_intermediate_stages_preserve_columns_of_edge_case_documents(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").where("doc_id < 3")
    nulls = spark.range(2).selectExpr(
        *(f"CAST(NULL AS {t}) AS {c}" for c, t in docs.dtypes)
    )
    edge_case_docs = (
        docs.union(docs).union(nulls).selectExpr("*", "7 AS kept", "7 AS n_words")
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, edge_case_docs, sample_dir)
        assert result.dtypes == edge_case_docs.dtypes
        assert result.where("doc_id = 0 AND kept = 7 AND n_words = 7").count() == 2
