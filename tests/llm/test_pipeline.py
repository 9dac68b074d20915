"""Tests that each pipeline stage removes only the content it targets. All texts and toxic terms are synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm.queries import table
from tallyhouse.llm.scratch import materialize, workspace
from tallyhouse.session import SPARK_ERRORS
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, to_local_path

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"})


def write_corpus(data_dir: Path, rows, labels=()) -> str:
    documents = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in rows
    ]
    pq.write_table(
        pa.Table.from_pylist(documents, DOCUMENTS_SCHEMA),
        data_dir / "documents.parquet",
    )
    pq.write_table(
        pa.Table.from_pylist(list(labels), LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_each_stage_filters_output_of_previous_stage(spark, tmp_path):
    passage = generate_text(999, 60)
    clean = {doc_id: generate_text(doc_id, 120) for doc_id in range(100)} | {
        0: f"{generate_text(0, 3000)}\n{passage}"
    }
    low_quality = {
        doc_id: generate_text(doc_id, 120).replace(" ", "### ")
        for doc_id in range(100, 130)
    } | {130: None, 131: "short"}
    toxic = {
        doc_id: f"wumpus {generate_text(doc_id, 120)} zorblax"
        for doc_id in range(200, 240)
    }
    duplicates = {300: clean[1], 301: f"{clean[0]} again"}
    duplicate_passages = {
        400: f"{generate_text(400, 200)}\n{passage}\nthe end",
        401: passage,
    }
    texts = clean | low_quality | toxic | duplicates | duplicate_passages
    labels = (
        {"doc_id": n, "quality": int(n not in low_quality), "toxic": int(n in toxic)}
        for n in texts
        if n % 4
    )
    data_dir = write_corpus(tmp_path, texts.items(), labels)

    docs = with_conflicting_columns(table(spark, data_dir, "documents"))
    expected_dtypes, remaining_ids = docs.dtypes, set(texts)
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [low_quality, toxic, duplicates, {401}]
    ):
        docs, remaining_ids = materialize(
            stage(spark, docs, data_dir)
        ), remaining_ids - set(removed_ids)
        assert docs.dtypes == expected_dtypes
        assert_rows(docs.select("doc_id"), [(doc_id,) for doc_id in remaining_ids])
    expected = clean | {400: f"{generate_text(400, 200)}\nthe end"}
    assert_rows(
        docs.select("doc_id", "text", "n_chars"),
        [(doc_id, text, len(text)) for doc_id, text in expected.items()],
    )
    assert {
        chunk.doc_id
        for chunk in corpus_pipeline.pack_sequences(spark, docs, data_dir).collect()
    } == set(expected)


@pytest.mark.parametrize(("index", "rows_left"), [(0, 6), (1, 12), (2, 9), (3, 11)])
def test_cleaning_stages_handle_edge_case_rows_without_labels(
    spark, tmp_path, index, rows_left
):
    data_dir = write_corpus(tmp_path, make_edge_case_rows())
    _, stage = corpus_pipeline.STAGES[index]
    assert (
        stage(
            spark,
            with_conflicting_columns(table(spark, data_dir, "documents")),
            data_dir,
        ).count()
        == rows_left
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, generate_text(1, 50)), (2, generate_text(1, 50)), (3, None)]],
    ids=["empty", "tiny"],
)
def test_end_to_end_run_packs_remaining_documents(spark, tmp_path, rows):
    packed = corpus_pipeline.run(spark, write_corpus(tmp_path, rows))
    assert_rows(
        packed.select("doc_id", "start", "sequence_id", "offset"),
        [(1, 0, 0, 0)] if rows else [],
    )


def test_cli_writes_padded_sequences_and_rejects_existing_output(
    spark, tmp_path, capsys
):
    output_path = str(tmp_path / "sequences")
    argv = [
        write_corpus(tmp_path, [(1, generate_text(1, 50)), (2, generate_text(1, 50))]),
        output_path,
        "--pad-id",
        "7",
    ]
    corpus_pipeline.main(argv, spark)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv, spark)
    assert "already exists" in capsys.readouterr().err

    (sequence,) = spark.read.parquet(output_path).collect()
    (num_tokens,) = sequence.lengths
    assert sequence.doc_ids == [1] and sequence.ids[num_tokens - 1 :] == [1] + [7] * (
        2048 - num_tokens
    )


def test_workspace_deletes_only_owned_tables_after_successful_replacement(spark):
    external = materialize(spark.range(3))
    with workspace(spark) as scratch:
        first = scratch.store(external, replaces=external)
        with pytest.raises(SPARK_ERRORS):
            scratch.store(
                first.selectExpr("IF(id = 2, raise_error('lost'), id) AS id"),
                replaces=first,
            )
        second = scratch.store(first.filter("id > 0"), replaces=first)
        assert (external.count(), second.count()) == (3, 2)
        assert not any(to_local_path(path).exists() for path in first.inputFiles())


def test_workspace_is_cleaned_up_on_job_failure(spark):
    with pytest.raises(ZeroDivisionError), workspace(spark) as scratch:
        assert scratch.store(spark.range(3)).count() / 0
    assert (
        not to_local_path(scratch.folder).exists()
        and to_local_path(scratch.folder).parent.exists()
    )
