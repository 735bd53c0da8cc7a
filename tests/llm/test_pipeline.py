"""Tests for the pipeline stages from raw documents to token IDs. The low-quality text is deliberately corrupted."""

from pathlib import Path

import pytest

import corpus_pipeline
from leadline.cluster import materialize, get_checkpoint_dir
from tests.helpers import make_df, sort_rows, collect_sorted
from tests.llm import plain
from tests.llm.samples import EDGE_CASE_TEXTS, make_documents_df, generate_text

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"


def write_tables(spark, data_dir, docs, labels, items) -> str:
    tables = {
        "documents": make_documents_df(
            spark, [(*row, None, None, None) for row in docs], EXTRA_COLUMNS_DDL
        ),
        "labels": make_df(spark, "doc_id long, quality int", labels),
        "benchmark": make_df(spark, "item_id long, text string", items),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_targeted_defects_and_preserves_clean_documents(
    spark, tmp_path
):
    clean_docs = {doc_id: generate_text(doc_id, 90) for doc_id in range(80)} | {
        80: generate_text(80, 20_000),
        None: generate_text(81, 90),
    }
    benchmark_text = generate_text(100, 15)
    unique_prefix = generate_text(101, 60)
    defective_docs = {
        200: generate_text(102, 90).replace(" ", "$$$ "),
        201: clean_docs[1],
        202: clean_docs[80] + " and more",
        203: f"{unique_prefix}\n{clean_docs[2]}",
        204: f"{generate_text(103, 60)} {benchmark_text}",
    }
    rows = [
        *clean_docs.items(),
        (3, clean_docs[3]),
        *defective_docs.items(),
        *enumerate(EDGE_CASE_TEXTS, start=300),
    ]
    data_dir = write_tables(
        spark,
        tmp_path,
        rows,
        [*((doc_id, 1) for doc_id in range(80)), (200, 0)],
        [(1, benchmark_text)],
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    schema = docs_df.schema
    remaining_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert docs_df.schema == schema
        remaining_ids_by_stage.append(
            [
                doc_id
                for (doc_id,) in collect_sorted(docs_df, "doc_id")
                if doc_id not in clean_docs
            ]
        )
    assert remaining_ids_by_stage == [
        [201, 202, 203, 204],
        [203, 204],
        [203, 204],
        [203],
    ]

    expected = clean_docs | {203: f"{unique_prefix}\n"}
    assert docs_df.count() == len(expected)
    assert {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }
    encoded_df = corpus_pipeline.encode_documents(spark, docs_df, data_dir)
    assert {
        row.doc_id: (row.token_ids, row.decoded_sha256) for row in encoded_df.collect()
    } == {
        doc_id: (plain.library_encoding().encode_ordinary(text), plain.sha256(text))
        for doc_id, text in expected.items()
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_with_minimal_schema(
    spark, tmp_path, name, stage
):
    clean_rows = [
        (10, generate_text(1, 20_000)),
        (11, generate_text(2, 60)),
        (None, generate_text(3, 60)),
    ]
    rows = [*enumerate(EDGE_CASE_TEXTS), *clean_rows, clean_rows[1]]
    result_df = stage(
        spark,
        make_df(spark, "doc_id long, text string", rows),
        write_tables(spark, tmp_path, [], [], []),
    )
    expected = {
        "quality_rules": [*clean_rows, clean_rows[1]],
        "simhash_near_dedup": [rows[0], *rows[3:-1]],
        "byte_level_bpe": [
            (doc_id, plain.library_encoding().encode_ordinary(text or ""))
            for doc_id, text in rows
        ],
    }
    assert collect_sorted(result_df.drop("n_tokens", "decoded_sha256")) == sort_rows(
        expected.get(name, rows)
    )


def test_pipeline_handles_empty_tables_and_keeps_only_final_checkpoint(spark, tmp_path):
    existing_checkpoints = set(Path(get_checkpoint_dir(spark)).glob("*"))
    assert (
        collect_sorted(
            corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])),
            "doc_id",
            "token_ids",
        )
        == []
    )
    (new_checkpoint,) = (
        set(Path(get_checkpoint_dir(spark)).glob("*")) - existing_checkpoints
    )
    assert len(list(new_checkpoint.rglob("_SUCCESS"))) == 1
