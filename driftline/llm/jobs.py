"""Predefined jobs over the text tables in `data_dir`. Each applies one operator to a whole table.

| Table | Columns |
| --- | --- |
| `documents` | `doc_id`, `text`, `lang`, `source`, `n_chars` |
| `labels` | `doc_id`, `quality`, `toxic` |
| `benchmark` | `item_id`, `text` |
| `pages` | `page_id`, `url`, `html` |
| `conversations` | `conv_id`, `turn`, `role`, `text` |
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from driftline.llm.chat import (
    PART_BYTES,
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from driftline.llm.decontamination import flag_contaminated
from driftline.llm.digests import digest_parts
from driftline.llm.packing import pack_pieces
from driftline.llm.pii import find_pii, fit_pii_model
from driftline.llm.pii_examples import generate_examples
from driftline.llm.pii_patterns import PATTERN_KINDS
from driftline.llm.quality import score_quality
from driftline.llm.revisits import deduplicate_records, resolve_revisits
from driftline.llm.simhash import find_near_duplicate_groups
from driftline.llm.suffix_tree import fit_suffix_tree, score_documents
from driftline.llm.tokens import tokenize_pieces
from driftline.llm.toxicity import fit_toxicity, score_toxicity
from driftline.llm.url_filter import apply_url_rules
from driftline.llm.warc import read_archives, records_from_pages, write_archives
from driftline.sources.files import escape_glob
from driftline.sources.scratch import create_metadata_df
from driftline.sources.tables import read_table

SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 0
URL_RULES = (
    {"verdict": "allow", "host": "org", "path": "/"},
    {"verdict": "block", "host": "example.org", "path": "/es/"},
    {"verdict": "block", "host": "example.org", "path": "/en/1"},
    {"verdict": "allow", "host": "com", "path": "/fr/"},
    {"verdict": "block", "host": "com", "path": "/de/"},
)

_WORD_CACHE_SIZE = 600_000


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share 13 consecutive words with a benchmark item, allowing up to two substitutions."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One fifth of the ids are `held_out`, so their labels are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_clauses",
        "worst_clause",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and perplexity, and whether it passes the quality filter."""
    return score_quality(read_table(spark, data_dir, "documents"))


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to deduplicated WARC archives, then read back each page's record metadata."""
    records = deduplicate_records(
        records_from_pages(read_table(spark, data_dir, "pages")), min_bytes=1000
    )
    archived_records = read_archives(
        spark, escape_glob(write_archives(records, output)), with_payloads=False
    )
    return resolve_revisits(archived_records).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def chat_digests(turns: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """Format conversations, parse them back, and compute digests of the parsed turns and loss text."""
    text = col("text")
    parsed = format_conversations(turns, part_bytes=part_bytes).withColumns(
        {
            "turns": parse_turns(text),
            "learned": array_join(extract_loss_texts(text, col("loss_spans")), ""),
        }
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    counts = {
        "n_turns": size("turns"),
        "loss_chars": length("learned"),
        "formatted_chars": length(text),
    }
    parts_with_counts = parsed.withColumns({"lines": array_join(lines, ""), **counts})
    return digest_parts(parts_with_counts, ["lines", "learned"], list(counts)).select(
        "conv_id",
        "n_turns",
        col("lines").alias("turns_sha256"),
        "loss_chars",
        col("learned").alias("loss_sha256"),
        "formatted_chars",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply `URL_RULES` to each page's URL. URLs that match no rule are allowed."""
    rules = create_metadata_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a suffix tree. One seventh of the ids are `held_out` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    tree = fit_suffix_tree(docs.filter(~held_out))
    train_tokens = lit(tree.n_tokens).cast("bigint").alias("train_tokens")
    return score_documents(docs, tree).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    return packing_plan(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack `docs`, replacing each piece's token ids with a checksum. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_pieces(
        docs, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_LENGTH, _WORD_CACHE_SIZE
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""
    detections = find_pii(
        read_table(spark, data_dir, "documents"),
        fit_pii_model(generate_examples(spark)),
    )

    def serialize_spans(spans_column: str) -> Column:
        entries = transform(
            spans_column,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(entries, ",")

    def count_pattern_matches(kind: str) -> Column:
        return (
            size(F.filter("certain", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return detections.withColumn(
        "certain", F.filter("spans", lambda span: span["by_pattern"])
    ).select(
        "doc_id",
        *map(count_pattern_matches, PATTERN_KINDS),
        sha2(serialize_spans("certain"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
        size("spans").cast("bigint").alias("n_spans"),
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )
