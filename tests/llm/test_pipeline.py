"""The email address in the injected test document is synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpus import collect_multiset, read_rows
from veilspan.llm import queries
from veilspan.sources import scratch
from veilspan.sources.files import Folder

JOBS = [
    queries.rule_quality,
    queries.language_model_scores,
    queries.benchmark_leaks,
    queries.personal_data_spans,
    queries.near_duplicate_classes,
    queries.classifier_quality,
    queries.license_labels,
    queries.token_round_trip,
    queries.archive_round_trip,
    queries.url_verdicts,
    corpus_pipeline.run,
]


def test_each_stage_handles_its_injected_documents(spark, corpus_dir, clean_dir, frame):
    high_quality_ids = {
        row["doc_id"] for row in read_rows(clean_dir, "labels") if row["quality"]
    }
    documents = [
        row
        for row in read_rows(clean_dir, "documents")
        if row["doc_id"] in high_quality_ids
    ]
    words = [
        word for row in documents if row["lang"] == "en" for word in row["text"].split()
    ]
    words = [word for word in words if word.strip(".,").isalpha()]
    clean_text, contaminated_text, pii_text = (
        " ".join(words[k::7][:300]) for k in range(3)
    )
    injected_texts = {
        9000: clean_text,
        9001: clean_text.upper().replace(" ", "!! "),
        9002: clean_text,
        9003: f"{clean_text} and more",
        9004: f"{contaminated_text} {read_rows(clean_dir, 'benchmark')[0]['text']}",
        9005: f"{pii_text}, jane [at] example [dot] com",
    }
    docs = queries.read_table(spark, corpus_dir, "documents")
    docs = docs.unionByName(
        frame(list(injected_texts.items()), "doc_id bigint, text string"), True
    )
    schema, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == schema
        input_docs = docs
        docs = scratch.save(stage(spark, docs, corpus_dir))
        stage_outputs.append(
            dict(
                docs.filter("doc_id BETWEEN 9000 AND 9005")["doc_id", "text"].collect()
            )
        )
        if len(stage_outputs) <= 3:
            assert docs.exceptAll(input_docs).isEmpty(), name

    assert [
        sorted(injected_texts.keys() - output.keys()) for output in stage_outputs[:3]
    ] == [
        [9001],
        [9001, 9002, 9003],
        [9001, 9002, 9003, 9004],
    ]
    assert (
        stage_outputs[3]
        == stage_outputs[4]
        == {9000: clean_text, 9005: f"{pii_text}, [EMAIL]"}
    )
    assert collect_multiset(docs, "doc_id") == collect_multiset(input_docs, "doc_id")


def test_run_retains_most_documents_and_cleans_up_intermediate_output(spark, clean_dir):
    scratch_root = Folder(spark, scratch.get_scratch_root(spark))
    initial_count = scratch_root.count("*-scratch-*")
    tokens = corpus_pipeline.run(spark, clean_dir)
    assert scratch_root.count("*-scratch-*") == initial_count + 1
    assert 0.6 < tokens.count() / len(read_rows(clean_dir, "documents")) < 0.9
    assert tokens.filter(
        "length(token_ids) != 4 * n_tokens OR text LIKE '%@%'"
    ).isEmpty()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
