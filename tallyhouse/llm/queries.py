"""Named queries that run each operator over a whole table. Each takes ``(spark, data_dir)``.

Where an operator returns long texts or token lists, its query returns their sizes and SHA-256 digests, so that
results can be compared across runs and with other tools.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    crc32,
    get,
    isnull,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    transform,
    trim,
)

from tallyhouse.llm import (
    bpe,
    decontamination,
    hash_forest,
    html_text,
    line_dedup,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from tallyhouse.llm.chat_layouts import normalize_turns, group_turns_into_records
from tallyhouse.llm.chat_template import ChatTemplate, format_chats
from tallyhouse.sources.parquet import read_table, read_tables

RANK_FILE = "byte_bpe_50k.tiktoken"


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the 50k byte-level vocabulary from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` env variable."""
    return bpe.Vocabulary.read(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_default_vocabulary(tokenizer_dir)
    )
    return encoded.select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("text", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article from each web page as plain text."""
    texts = html_text.extract_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte sequences seen in an earlier document, returning counts and a digest of the remaining bytes."""
    deduplicated = suffix_dedup.remove_repeated_bytes(
        read_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        _total_span_length("removed").alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation for training and return digests of the turns and loss text parsed from the output."""
    return digest_conversations(read_table(spark, data_dir, "conversations"))


def digest_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute ``chat_digests`` for a DataFrame with one row per turn.

    Hashing is sequential, so this is the only step that has to aggregate all parts of a conversation.
    """
    parts = format_chats(normalize_turns(group_turns_into_records(turns)), template)
    parsed = parts.select(
        "conv_id",
        "part",
        length("formatted").alias("chars"),
        template.read_turns(col("formatted")).alias("turns"),
        template.read_loss_text(col("formatted"), col("loss_spans")).alias("loss"),
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )

    def hash_parts(text: Column) -> Column:
        sorted_parts = sort_array(
            collect_list(struct(isnull("part"), "part", text.alias("text")))
        )
        return sha2(array_join(sorted_parts["text"], ""), 256)

    return parsed.groupBy("conv_id").agg(
        F.sum(_array_size("turns")).alias("n_turns"),
        hash_parts(array_join(lines, "")).alias("turns_sha256"),
        F.sum(length("loss")).alias("loss_chars"),
        hash_parts(col("loss")).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels for a quarter of the ids are held out to measure accuracy."""
    documents, labels = read_tables(spark, data_dir, "documents", "labels")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    scores = toxicity.score(
        documents, toxicity.train_from_labels(documents, labels.filter(~held_out))
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def repeated_window_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in an earlier document, returning counts and a digest of the remaining words."""
    deduplicated = substring_dedup.remove_repeated_windows(
        read_table(spark, data_dir, "documents")
    )
    # Skip single spaces: they are by far the most common separator and are already normalized.
    normalized = trim(regexp_replace("text", r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " "))
    n_removed = _total_span_length("removed").alias("n_removed")
    return deduplicated.select(
        "doc_id", "n_words", n_removed, sha2(normalized, 256).alias("kept_sha256")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing benchmark items, with the match count, closest item and its word edit distance."""
    contamination = decontamination.find_contamination(
        *read_tables(spark, data_dir, "documents", "benchmark")
    )
    closest = get("matches", 0)
    return contamination.select(
        "doc_id",
        (_array_size("matches") > 0).alias("contaminated"),
        _array_size("matches").alias("n_items"),
        closest["item_id"].alias("item_id"),
        closest["edits"].alias("edit_distance"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return hash_forest.nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-source boilerplate lines, returning each document's cleaned text and line counts."""
    cleaned = line_dedup.remove_boilerplate(
        read_table(spark, data_dir, "documents"), host="source"
    )
    return cleaned.select(
        "doc_id",
        col("n_lines").cast("long"),
        _array_size("removed").alias("n_removed"),
        "text",
    )


def _array_size(array_col: str) -> Column:
    return array_size(array_col).cast("long")


def _total_span_length(spans_col: str) -> Column:
    return aggregate(
        spans_col,
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
