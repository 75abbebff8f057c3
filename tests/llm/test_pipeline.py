"""End-to-end pipeline tests on a synthetic corpus with records that exercise each stage."""

from random import Random

import pytest

import corpus_pipeline
from tallyhouse.frames import create_literal_df
from tallyhouse.llm import bpe
from tallyhouse.llm.queries import load_default_vocabulary
from tests.llm import plain
from tests.support import assert_rows_equal

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}
RANDOM = Random(0)
ITEM = plain.generate_text(RANDOM, 30)
CLEAN_DOCS = {doc_id: plain.generate_text(RANDOM, 200) for doc_id in range(200)} | {
    200: plain.generate_text(RANDOM, 100_000),
    201: None,
}
TOXIC_DOCS = {
    doc_id: f"{plain.generate_text(RANDOM, 200)} grumb snarl grumb"
    for doc_id in range(300, 360)
}
DUPLICATE_DOCS = {
    400: CLEAN_DOCS[1],
    401: CLEAN_DOCS[2].upper(),
    402: f"{CLEAN_DOCS[200]} end",
    403: "",
}
CONTAMINATED_DOCS = {
    500: f"{plain.generate_text(RANDOM, 99)} {ITEM}",
    501: f"{ITEM.replace(' ', ' so ', 2)} {plain.generate_text(RANDOM, 99)}",
}
EDGE_CASE_DOCS = [(None, plain.generate_text(RANDOM, 50)), (7, CLEAN_DOCS[7])]


def write_tables(spark, folder: str, **rows_by_table: list[tuple]) -> None:
    for name, schema in SCHEMAS.items():
        df = plain.with_conflicting_columns(
            create_literal_df(spark, rows_by_table.get(name, []), schema)
        )
        df.write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict:
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = []
    for doc_id, text in [
        *(CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS).items(),
        *EDGE_CASE_DOCS,
    ]:
        text = (
            f"{text}\nSubscribe to our newsletter"
            if text and doc_id and doc_id % 2 == 0
            else text
        )
        rows.append(
            (doc_id, text, None, "site" if doc_id and doc_id % 3 else None, None)
        )
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id in CLEAN_DOCS | TOXIC_DOCS
        if doc_id % 4 < 2
    ]
    write_tables(spark, folder, documents=rows, labels=labels, benchmark=[(1, ITEM)])
    corpus_pipeline.run(spark, folder, output_dir=folder)
    table_names = ["documents.parquet", *(name for name, _ in corpus_pipeline.STAGES)]
    return {name: spark.read.parquet(f"{folder}/{name}") for name in table_names}


def test_each_stage_drops_expected_documents_and_preserves_schema(outputs):
    dfs = list(outputs.values())[:-1]
    assert all(df.dtypes == dfs[0].dtypes for df in dfs)
    for input_df, output_df, expected_dropped in zip(
        dfs, dfs[1:], [TOXIC_DOCS, {}, DUPLICATE_DOCS, CONTAMINATED_DOCS], strict=False
    ):
        assert_rows_equal(
            input_df.select("doc_id").exceptAll(output_df.select("doc_id")),
            [(doc_id,) for doc_id in expected_dropped],
        )


def test_n_chars_matches_text_length_after_line_dedup(outputs):
    assert (
        outputs["line_dedup"].filter("n_chars IS DISTINCT FROM length(text)").isEmpty()
    )


def test_tokens_decode_to_clean_texts_without_boilerplate(outputs):
    tokens_df = outputs["byte_bpe"]
    expected = [
        (doc_id, text or "") for doc_id, text in [*CLEAN_DOCS.items(), *EDGE_CASE_DOCS]
    ]
    assert_rows_equal(bpe.decode(tokens_df, load_default_vocabulary()), expected)
    assert tokens_df.filter("NOT is_lossless OR n_tokens != size(token_ids)").isEmpty()


def test_empty_input_returns_no_rows(spark, folder):
    write_tables(spark, folder)
    assert_rows_equal(corpus_pipeline.run(spark, folder), [])
