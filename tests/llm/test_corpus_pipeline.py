"""End-to-end corpus pipeline tests on handcrafted and edge-case documents. All credentials are fake."""

from __future__ import annotations

from itertools import groupby
from unittest.mock import Mock

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallybrook.llm.queries import PACKING_TOKENIZER, tokenizer_file
from tallybrook.session import stage
from tests.llm.support import (
    make_corpus,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
)
from tests.test_lost_executors import losing_shuffle_output


def make_documents(spark, rows):
    return make_corpus(spark, rows).selectExpr(
        "*", "'en' AS lang", "'site' AS source", "bigint(length(text)) AS n_chars"
    )


def assert_packed(pieces_df, expected_texts: dict[int, str]) -> None:
    packed_ids = {
        doc_id: np.frombuffer(
            b"".join(piece.ids for piece in doc_pieces), "<u4"
        ).tolist()
        for doc_id, doc_pieces in groupby(
            pieces_df.orderBy("sequence_id", "offset").collect(),
            lambda piece: piece.doc_id,
        )
    }
    tokenizer = Tokenizer.from_file(tokenizer_file(PACKING_TOKENIZER))
    assert packed_ids == {
        doc_id: [*tokenizer.encode(text).ids, 1]
        for doc_id, text in expected_texts.items()
    }


def test_applies_every_stage_despite_lost_shuffle_output(spark, tmp_path):
    passage = prose(50, 60)
    expected = {doc_id: prose(doc_id, 200) for doc_id in range(8)}
    rows = [
        (doc_id, f"{text}\nAccept our cookies") for doc_id, text in expected.items()
    ]
    rows += [
        (10, "too short"),
        (11, prose(0, 200) + " indeed"),
        (12, f"{prose(12, 90)}({passage})"),
    ]
    rows += [
        (13, f"{prose(13, 90)}[{passage}]"),
        (14, f"{prose(14, 90)} password: made-up-value"),
    ]
    expected |= {
        12: dict(rows)[12],
        13: f"{prose(13, 90)}[]",
        14: f"{prose(14, 90)} password: [REDACTED]",
    }
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    with losing_shuffle_output(spark):
        assert_packed(corpus_pipeline.run(spark, str(tmp_path)), expected)


def test_stages_preserve_schema_on_edge_case_rows(spark):
    documents = stage(
        with_clashing_columns(make_documents(spark, make_edge_case_documents()))
    )
    for _, run_stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(run_stage(spark, documents, "unused"))
        assert result_df.dtypes == documents.dtypes
        assert result_df.filter("NOT n_chars <=> length(text)").isEmpty()


def test_secrets_do_not_leak_when_their_context_is_removed(spark, tmp_path):
    key_template = "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----"
    shared_prefix = prose(99, 40) + " password: "
    raw_suffixes = ["\n" + key_template.format(letter * 40) for letter in "ghijklm"] + [
        f"({shared_prefix}made-up-1)",
        f"[{shared_prefix}made-up-2]",
    ]
    cleaned_suffixes = ["\n[REDACTED]"] * 7 + [f"({shared_prefix}[REDACTED])", "[]"]
    rows, expected = (
        [(n, prose(n, 150) + suffix) for n, suffix in enumerate(suffixes)]
        for suffixes in (raw_suffixes, cleaned_suffixes)
    )
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_packed(corpus_pipeline.run(spark, str(tmp_path)), dict(expected))


@pytest.mark.parametrize(
    "rows, kept",
    [
        ([], set()),
        ([(1, "too short")], set()),
        (make_edge_case_documents(), {4, 5, 6, None}),
    ],
)
def test_pipeline_handles_empty_and_edge_case_input(spark, tmp_path, rows, kept):
    with_clashing_columns(make_documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert {
        piece.doc_id for piece in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == kept


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    documents = make_documents(spark, [(1, "kept"), (2, "dropped")])
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    first_stage = Mock(return_value=documents.filter("doc_id = 1"))
    failing_stage = Mock(side_effect=RuntimeError)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", failing_stage)]
    )
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    corpus_pipeline.STAGES[1] = ("second", lambda spark, docs, folder: docs)
    assert [
        row.text
        for row in corpus_pipeline.run(
            spark, str(tmp_path), str(tmp_path / "out")
        ).collect()
    ] == ["kept"]
    assert first_stage.call_count == 1
