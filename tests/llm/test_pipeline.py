import numpy as np
import pytest

import corpus_pipeline
from parcelstar.llm.__main__ import main
from parcelstar.llm.decontamination import REMOVAL_MARKER
from parcelstar.sources.tables import literal_table, materialize
from tests.building import collect_as_dict, rows_of
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    get_preserved_columns,
    prose,
    with_conflicting_columns,
)

ITEM = prose(900, 20)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    benchmark_df = literal_table(
        spark, [(1, ITEM), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    clean_texts = {n: prose(n, 100_000 if n == 7 else 60) for n in range(30)}
    dirty_texts = {
        30: None,
        31: "",
        32: "άγνωστη γλώσσα",
        40: clean_texts[3],
        41: clean_texts[4] + " tako",
        50: ITEM,
        51: f"{prose(51)} {ITEM}",
        # The email address is synthetic test data.
        60: f"{prose(60)} pat@example.com",
    }
    rows = [*clean_texts.items(), *dirty_texts.items(), (5, clean_texts[5])]
    ids, texts = zip(*rows)
    docs = with_conflicting_columns(
        documents(spark, texts, doc_id=ids, source=[None] * len(rows))
    )
    remaining_ids = list(ids)
    *filter_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for (name, stage), dropped_ids in zip(
        filter_stages, ([30, 31, 32], [40, 41, 5], [50], []), strict=True
    ):
        input_docs, docs = docs, materialize(stage(spark, docs, folder), name)
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert rows_of(docs, "doc_id") == [
            (doc_id,) for doc_id in sorted(remaining_ids)
        ]
        assert docs.dtypes == input_docs.dtypes

    redacted_texts = {51: f"{prose(51)} {REMOVAL_MARKER}", 60: f"{prose(60)} [EMAIL]"}
    assert collect_as_dict(docs, "doc_id", "text") == clean_texts | redacted_texts
    assert docs.where("n_chars <> length(text)").isEmpty() and get_preserved_columns(
        docs
    ) == set(CONFLICTING_COLUMNS)
    assert {row.doc_id for row in packing_stage(spark, docs, folder).collect()} == set(
        remaining_ids
    )


@pytest.mark.parametrize(
    "texts", [[], [prose(1), prose(1), prose(2), None]], ids=["empty", "few"]
)
def test_pipeline_runs_end_to_end(spark, folder, texts):
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, folder)
    assert rows_of(packed_df, "doc_id", "pack_id") == (
        [(0, 0), (2, 0)] if texts else []
    )


def test_interrupted_run_resumes_and_writes_cleaned_tokens(
    spark, folder, tokenizer, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    # The email address is synthetic test data.
    text = f"{prose(1)} {ITEM} {prose(2)} pat@example.com"
    documents(spark, [text, text, None]).write.parquet(f"{folder}/documents.parquet")
    stages = corpus_pipeline.STAGES
    output_dir = f"{folder}/out"
    failing_stages = [(name, interrupt) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(InterruptedError):
        corpus_pipeline.publish(spark, folder, output_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    corpus_pipeline.main(["--tables", folder, "--output", output_dir])

    (sequence,) = spark.read.parquet(f"{output_dir}/sequences.parquet").collect()
    *token_ids, last_token_id = sequence.token_ids
    assert (
        tokenizer.decode(np.array(token_ids))
        == f"{prose(1)} {REMOVAL_MARKER} {prose(2)} [EMAIL]"
    )
    assert (last_token_id, sequence.doc_ids) == (tokenizer.end_of_text, [0])
    with pytest.raises(FileExistsError, match="holds results for"):
        corpus_pipeline.publish(spark, f"{folder}/other", output_dir)


def test_cli_runs_single_job(spark, folder):
    documents(spark, [prose(1), ITEM]).write.parquet(f"{folder}/documents.parquet")
    main(["benchmark_contamination", "--tables", folder, "--output", f"{folder}/out"])
    assert rows_of(spark.read.parquet(f"{folder}/out"), "doc_id", "n_hit") == [
        (0, 0),
        (1, 20),
    ]
