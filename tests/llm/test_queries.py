"""Tests that compare the named queries with independent reference results on the sample tables."""

import html
import re
from collections import defaultdict

import numpy as np
import tiktoken

from tallyhouse.llm import queries, queries_sql
from tallyhouse.llm.bpe import SPLIT_PATTERN
from tests.llm import plain
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    collect_tuples,
)


def read_document_texts(folder: str) -> list[tuple[int, str]]:
    return [
        (doc_id, text or "")
        for doc_id, text in plain.read_parquet_rows(
            folder, "documents", "doc_id", "text"
        )
    ]


def test_token_digests_match_tiktoken(spark, sample_dir):
    ranks = queries.load_default_vocabulary().ranks()
    encoding = tiktoken.Encoding(
        "sample", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    expected = []
    for doc_id, text in read_document_texts(sample_dir):
        ids = encoding.encode_ordinary(text)
        expected.append(
            (
                doc_id,
                len(ids),
                plain.digest(" ".join(map(str, ids))),
                plain.digest(text),
            )
        )
    assert_rows_equal(queries.token_digests(spark, sample_dir), expected)


def test_page_texts_match_article_blocks(spark, sample_dir):
    expected = []
    for page_id, url, page in plain.read_parquet_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", "".join(re.findall("(?s)<article>(.*)</article>", page or ""))
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows_equal(queries.page_texts(spark, sample_dir), expected)


def test_simhash_groups_match_brute_force(spark, sample_dir):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in plain.cluster_by_simhash(
            read_document_texts(sample_dir)
        )
    ]
    assert_rows_equal(queries.simhash_groups(spark, sample_dir), expected)


def test_repeated_byte_removal_matches_brute_force(spark, sample_dir):
    rows = [(doc_id, text.encode()) for doc_id, text in read_document_texts(sample_dir)]
    expected = [
        (
            doc_id,
            len(data),
            sum(mask),
            len(plain.spans(mask)),
            plain.digest(bytes(plain.drop_masked_items(data, mask))),
        )
        for (doc_id, data), mask in zip(
            rows, plain.compute_duplicate_masks(rows, 50), strict=True
        )
    ]
    assert_rows_equal(queries.repeated_byte_removal(spark, sample_dir), expected)


def test_chat_digests_match_reference_sql(spark, sample_dir):
    assert assert_matches_sql(
        queries.chat_digests(spark, sample_dir), queries_sql.CHAT_DIGESTS, sample_dir
    )


def test_repeated_window_removal_matches_reference_sql(spark, sample_dir):
    result_df = queries.repeated_window_removal(spark, sample_dir)
    assert assert_matches_sql(
        result_df, queries_sql.REPEATED_WINDOW_REMOVAL, sample_dir
    )


def test_boilerplate_removal_matches_reference_sql(spark, sample_dir):
    result_df = queries.boilerplate_removal(spark, sample_dir)
    assert assert_matches_sql(result_df, queries_sql.BOILERPLATE_REMOVAL, sample_dir)


def test_toxicity_meets_precision_and_recall_targets_on_held_out_labels(spark):
    labels = dict(
        plain.read_parquet_rows(data_dir("sf0.1"), "labels", "doc_id", "toxic")
    )
    scored_rows = collect_tuples(queries.toxicity_scores(spark, data_dir("sf0.1")))
    assert all(
        0 <= score <= 1 and prediction == (score >= 0.3)
        for _, _, score, prediction in scored_rows
    )
    y_true, y_pred = np.array(
        [(labels[row[0]], row[3]) for row in scored_rows if row[1] and row[0] in labels]
    ).T
    assert y_pred[y_true == 1].mean() >= 0.9
    assert y_true[y_pred == 1].mean() >= 0.9


def test_contamination_finds_exact_matches_and_respects_edit_threshold(
    spark, sample_dir
):
    items = dict(plain.read_parquet_rows(sample_dir, "benchmark", "item_id", "text"))
    documents = dict(read_document_texts(sample_dir))
    results = collect_tuples(queries.benchmark_contamination(spark, sample_dir))
    assert len(results) == len(documents) and any(row[1] for row in results)
    for doc_id, is_contaminated, match_count, item_id, edits in results:
        assert match_count >= sum(item in documents[doc_id] for item in items.values())
        if is_contaminated:
            item_words, doc_words = (
                re.findall(r"[^\W_]+", text.lower())
                for text in (items[item_id], documents[doc_id])
            )
            assert (
                edits
                == plain.substring_distance(item_words, doc_words)
                <= 0.2 * len(item_words)
            )


def test_neighbours_meet_target_recall_with_exact_scores(spark, sample_dir):
    rows = [
        row
        for row in plain.read_parquet_rows(
            sample_dir, "embeddings", "vec_id", "embedding"
        )
        if row[1]
    ]
    ids, vectors = (np.array(column) for column in zip(*rows, strict=True))
    neighbours_by_query = defaultdict(list)
    for query_id, *neighbour in sorted(
        collect_tuples(queries.embedding_neighbours(spark, sample_dir))
    ):
        neighbours_by_query[query_id].append(neighbour)
    assert list(neighbours_by_query) == sorted(ids[ids % 20 == 0])
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        ranks, neighbour_ids, scores = zip(*neighbours, strict=True)
        exact_scores = np.where(
            ids == query_id, -np.inf, vectors @ vectors[ids == query_id][0]
        )
        assert ranks == tuple(range(1, 21))
        assert np.allclose(
            scores,
            np.sort(exact_scores[np.isin(ids, neighbour_ids)])[::-1],
            rtol=1e-12,
            atol=0,
        )
        hits += np.isin(ids[np.lexsort((ids, -exact_scores))[:20]], neighbour_ids).sum()
    assert hits >= 0.95 * 20 * len(neighbours_by_query)
