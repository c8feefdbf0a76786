"""Ids come back as they went in, also large ones beside a null; rows are made up for the test."""

import os

import pytest

import corpus_pipeline
from paysentry.llm import chat, ngram_join, pieces, quality, toxicity

BIG = 2**60 + 1
IDS = {None, BIG, BIG + 2}


@pytest.fixture(scope="module")
def docs(spark):
    texts = ["one two three", "a quite different text", "words and more words"]
    return spark.createDataFrame([(i, t, 0.25) for i, t in zip([BIG, None, BIG + 2], texts)], "doc_id long, text string, score double").coalesce(1)


@pytest.mark.parametrize("job", [
    lambda d: ngram_join.near_copies(d), lambda d: quality.document_statistics(d),
    lambda d: quality.score(quality.document_statistics(d), quality.train(d.selectExpr("array(0D) as x", "0D as label").limit(0))),
    lambda d: pieces.tokenised(d, pieces.default_table())], ids=["near copies", "statistics", "quality", "tokens"])
def test_documents_keep_their_ids(docs, job):
    assert {r.doc_id for r in job(docs).collect()} == IDS


def test_conversations_keep_their_ids(docs):
    turns = docs.selectExpr("doc_id as conv_id", "1L as turn", "'user' as role", "text")
    segments = chat.format_conversations(turns)
    assert {r.conv_id for r in segments.collect()} == IDS == {r.conv_id for r in chat.conversation_digests(segments).collect()}


def test_a_score_column_survives_the_toxicity_stage(spark, docs, scratch_dir):
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    left = corpus_pipeline.drop_toxic(spark, docs, scratch_dir)
    assert left.columns == docs.columns and {r.score for r in left.collect()} == {0.25}
    assert toxicity.score_texts(docs, toxicity.fit([], []), score_col="toxicity").columns == [*docs.columns, "toxicity"]
