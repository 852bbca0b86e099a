import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from salesloom.llm import queries
from salesloom.llm.pretokens import vocabulary_path
from tests.llm.made_up import edge_case_documents, generate_text, generate_short_words

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, source string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
DOCUMENT_QUERIES = [
    queries.personal_data_report,
    queries.repeated_bytes_report,
    queries.quality_report,
    queries.near_duplicate_report,
    queries.encoding_report,
    queries.token_count_report,
    queries.packing_report,
    queries.secrets_report,
    corpus_pipeline.run,
]


def test_packed_token_ids_reflect_every_stage(spark, documents, folder_with):
    clean_text = generate_text(1, 800)
    passage = generate_text(2, 100)
    # The password is a dummy test value.
    rows = [
        *[
            (1, clean_text),
            (1, clean_text),
            (2, clean_text + "more"),
            (3, "too short"),
            (4, None),
        ],
        (5, f"{generate_text(5, 200)}({passage})"),
        (6, f"{generate_text(6, 200)}[{passage}]"),
        (None, f"{generate_text(7, 50)} password=n0tReal9z end"),
    ]
    expected = {
        1: clean_text,
        5: f"{generate_text(5, 200)}()",
        6: f"{generate_text(6, 200)}[]",
        None: f"{generate_text(7, 50)} [SECRET] end",
    }
    pieces = corpus_pipeline.run(spark, folder_with(documents(rows)))
    actual = {}
    for piece in pieces.orderBy("start").collect():
        actual.setdefault(piece.doc_id, []).extend(np.frombuffer(piece.ids, "<u4"))
    tokenizer = Tokenizer.from_file(vocabulary_path("word_bpe_49k.json"))
    assert actual == {
        doc_id: [*tokenizer.encode(text).ids, 2] for doc_id, text in expected.items()
    }


def test_removes_repeated_50_word_passage_regardless_of_byte_length(spark, documents):
    passage = generate_short_words(1, 50)
    phrase = generate_short_words(2, 49)
    rows = [
        (1, f"one {passage} end"),
        (2, "two " + passage.replace(" ", "\r\n", 3) + " fin"),
    ]
    unchanged = [
        (3, f"three {phrase} stop"),
        (4, f"four {phrase} halt"),
        (5, generate_short_words(3, 80)),
    ]
    cleaned = corpus_pipeline.remove_repeated_passages(
        spark, documents(rows + unchanged), ""
    )
    actual = sorted(map(tuple, cleaned.select("doc_id", "text").collect()))
    assert actual == [(1, "one  end"), (2, "two  fin"), *unchanged]


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_preserves_input_schema(spark, documents, stage):
    docs = documents(edge_case_documents())
    result = stage(spark, docs, "")
    assert result.dtypes == docs.dtypes
    assert (
        result.filter("doc_id = 1100").collect()
        == docs.filter("doc_id = 1100").collect()
    )


@pytest.mark.parametrize(
    ("query", "name"),
    [
        (queries.archive_round_trip, "pages"),
        (queries.similar_embeddings, "embeddings"),
        *((query, "documents") for query in DOCUMENT_QUERIES),
    ],
)
def test_empty_input_returns_empty_result(spark, table, folder_with, query, name):
    assert (
        query(spark, folder_with(table(TABLE_SCHEMAS[name], []), name)).collect() == []
    )
