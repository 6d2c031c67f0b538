"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.odd_documents import PROSE_IDS
from tests.support import assert_same_rows


def test_stages_process_edge_case_documents_and_preserve_schema(spark, sample, odd):
    rows = odd.collect()
    filtered_df, deduped_df, redacted_df, mixed_df, encoded_df = (
        stage(spark, odd, sample.folder) for _, stage in corpus_pipeline.STAGES
    )
    assert (
        filtered_df.dtypes
        == deduped_df.dtypes
        == redacted_df.dtypes
        == mixed_df.dtypes
        == odd.dtypes
    )

    assert_same_rows(
        filtered_df.collect(), [row for row in rows if row.doc_id in PROSE_IDS]
    )
    assert_same_rows(
        deduped_df.collect(), {row for row in rows if row.doc_id not in (1, 9, 10)}
    )
    for before, after in zip(rows, redacted_df.collect(), strict=True):
        assert (before.text == after.text) != bool(
            brute_force.base_secrets(before.text)
        )
        assert not brute_force.base_secrets(after.text)
        assert after.n_chars == (None if after.text is None else len(after.text))
    word_counts = [
        sum(len(brute_force.split_words(row.text)) for row in corpus)
        for corpus in (rows, mixed_df.collect())
    ]
    assert abs(word_counts[1] - 1.5 * word_counts[0]) <= 4
    assert encoded_df.count() == len(rows)


def test_all_stages_handle_empty_input(spark, sample, no_documents, folder):
    for _, stage in corpus_pipeline.STAGES:
        no_documents = folder.store(stage(spark, no_documents, sample.folder))
    assert no_documents.isEmpty()


def test_end_to_end_output_reflects_every_stage(spark, sample):
    rows = corpus_pipeline.run(spark, sample.folder).collect()
    doc_counts = Counter(row.doc_id for row in rows)
    source_docs = [
        (doc["doc_id"], doc["text"])
        for doc in sample["documents"]
        if doc["doc_id"] in doc_counts
    ]
    assert len(doc_counts) > len(sample["documents"]) / 2 and set(
        doc_counts.values()
    ) == {1, 2}
    assert not any(
        brute_force.compute_base_quality(text)[-1] for _, text in source_docs
    )
    assert (
        sum(
            label["doc_id"] in doc_counts
            for label in sample["labels"]
            if not label["quality"]
        )
        <= 2
    )
    assert all(
        is_kept for *_, is_kept in brute_force.near_duplicate_groups(source_docs)
    )
    decoded_texts = [
        brute_force.piece_processor().decode(row.piece_ids) for row in rows
    ]
    assert all(row.lossless for row in rows) and not any(
        map(brute_force.base_secrets, decoded_texts)
    )
    assert any("[REDACTED]" in text for text in decoded_texts)
