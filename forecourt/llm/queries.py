"""Queries that run each operator on a directory's full `documents` table and return one summary row per document.

Texts and span lists are reported as digests, so that two runs can be compared without copying the corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from forecourt.llm import secret_scan
from forecourt.llm.chat import (
    format_conversations,
    extract_loss_text,
    parse_turns,
    text_parts,
)
from forecourt.llm.corpus import (
    NUM_SHARDS,
    read_table,
    fit_training_mixture,
    with_mixing_columns,
)
from forecourt.llm.decontamination import find_contamination
from forecourt.llm.expressions import WHITESPACE_PATTERN, null_to_empty, record
from forecourt.llm.findings import RegexRule
from forecourt.llm.language import fit_language_model, identify_languages
from forecourt.llm.mixing import sample_mixture
from forecourt.llm.near_duplicates import near_duplicate_classes
from forecourt.llm.pii import formats
from forecourt.llm.pii.examples import generate_synthetic_examples
from forecourt.llm.pii.model import find_pii, fit_pii_model
from forecourt.llm.repeated_passages import remove_repeated_passages
from forecourt.llm.repetition import judge_repetition
from forecourt.llm.sharding import assign_shards, stored_size
from forecourt.sources.scratch import materialize


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length and repetition metrics, and whether it passes the quality filters."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    metrics = judge_repetition(_read_documents(spark, data_dir))
    return metrics.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "covered_fraction",
        "longest_repeat",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document using regex rules and a model trained on synthetic examples."""
    model = fit_pii_model(generate_synthetic_examples(spark))
    return _build_findings_report(
        find_pii(_read_documents(spark, data_dir), model), "pii", formats.RULES
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document using regex rules and token efficiency."""
    return _build_findings_report(
        secret_scan.scan_secrets(_read_documents(spark, data_dir)),
        "secrets",
        secret_scan.RULES,
    )


def _build_findings_report(
    docs: DataFrame, findings_col: str, rules: Sequence[RegexRule]
) -> DataFrame:
    """Return a match count per rule, a digest of the rule-based findings, and all `spans` as kind:start:end."""

    def serialize_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda f: concat_ws(":", f["kind"], f["start"], f["end"])),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            size(F.filter(rule_findings, lambda finding: finding["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_findings = F.filter(findings_col, lambda finding: finding["by_rule"])
    return docs.select(
        "doc_id",
        *[count_findings(rule.kind) for rule in rules],
        sha2(serialize_spans(rule_findings), 256).alias("base_sha256"),
        serialize_spans(findings_col).alias("spans"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format plain `text` turns, parse the formatted text back, and return counts and digests per conversation.

    Blocks are formatted and parsed independently. Only the two digests require a whole conversation in one row, because
    a SHA-256 digest cannot be computed from the digests of its parts.
    """

    def hash_field(field: str) -> Column:
        return sha2(array_join(col("blocks")[field], ""), 256)

    blocks = format_conversations(conversations.withColumn("parts", text_parts("text")))
    formatted = col("formatted")
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    block = struct(
        isnull("block"),
        "block",
        "place",
        array_join(lines, "").alias("said"),
        "learned",
    )
    return (
        blocks.withColumns(
            {
                "turns": parse_turns(formatted),
                "learned": extract_loss_text(formatted, col("loss_spans")),
            }
        )
        .groupBy("conv_id")
        .agg(
            sort_array(collect_list(block)).alias("blocks"),
            F.sum(size("turns")).alias("n_turns"),
            F.sum(length("learned")).alias("loss_chars"),
            F.sum(length(formatted)).alias("formatted_chars"),
            F.sum(size("attachments")).alias("n_attachments"),
            F.sum("attachment_tokens").alias("attachment_tokens"),
        )
        .select(
            "conv_id",
            "n_turns",
            hash_field("said").alias("turns_sha256"),
            "loss_chars",
            hash_field("learned").alias("loss_sha256"),
            "formatted_chars",
            "n_attachments",
            "attachment_tokens",
        )
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are `held_out` of training to measure accuracy."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 3 == 1
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.9."""
    return near_duplicate_classes(
        _read_documents(spark, data_dir), shingle_words=3, threshold=0.9
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's removed word count and a digest of the remaining words."""
    normalized_text = trim(regexp_replace("kept_text", f"{WHITESPACE_PATTERN}+", " "))
    deduplicated = remove_repeated_passages(
        _read_documents(spark, data_dir), min_words=20
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word 10-gram overlap with the benchmark, with a count and digest of the matched items."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def mixture_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampling probability under the training mixture, and whether it was sampled."""
    doc_metadata = with_mixing_columns(_read_documents(spark, data_dir))
    doc_metadata = materialize(
        doc_metadata.select("doc_id", "source", "lang", "topic", "n_tokens")
    )
    return sample_mixture(doc_metadata, fit_training_mixture(doc_metadata))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot.

    `law` records that shards are balanced by bytes. Changing the shard count requires repacking, so `grown_shard` is
    always null.
    """
    metrics = {"size": stored_size("text"), "text_crc32": crc32(null_to_empty("text"))}
    return assign_shards(
        _read_documents(spark, data_dir).withColumns(metrics), NUM_SHARDS
    ).select(
        "doc_id",
        *metrics,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
