"""Predefined queries that run each operator on a data directory and summarise it per document."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    crc32,
    flatten,
    isnull,
    length,
    lit,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from pixelweir import storage
from pixelweir.llm import (
    chat,
    corpus,
    decontamination,
    language_id,
    line_dedup,
    mixing,
    near_dedup,
    quality,
    token_output,
    toxicity,
)
from pixelweir.llm.expressions import sha256, total
from pixelweir.llm.joins import skew_aware_join
from pixelweir.llm.minhash import MinHash
from pixelweir.plans import resolve_output_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2

# Source weights cycle through 1, 2, 3 in order of source name.
CYCLIC_MIX_CONFIG = mixing.MixConfig(
    lambda sources: [1 + i % 3 for i in range(len(sources))]
)


def compute_chat_digests(conversations: DataFrame) -> DataFrame:
    """Format plain-text conversations, then parse the result and hash its turns and loss text.

    Most conversations have a single segment and are hashed in the partition that formatted them.
    Partial SHA-256 digests cannot be merged, so longer conversations collect their segments first.
    """
    segments = chat.format_chats(
        conversations.withColumn("parts", chat.text_to_parts(col("text")))
    )
    key = struct("conv_id").alias("key")
    segment_ids = conversations.select(key, chat.segment_number().alias("segment"))
    split_flags = segment_ids.groupBy("key").agg(
        (F.min("segment") < F.max("segment")).alias("is_cut")
    )

    turns = transform(
        chat.parse_turns(col("text")),
        lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    loss_text = chat.extract_loss_text(col("text"), col("loss_spans"))
    parsed = segments.select(
        key,
        struct("segment", turns.alias("turns"), loss_text.alias("learned")).alias(
            "read"
        ),
        length("text").alias("n_chars"),
        "n_tokens",
        size("attachments").alias("n_attachments"),
    )
    flagged = skew_aware_join(
        parsed, storage.stage(split_flags.filter("is_cut")), "key", "left", segment_ids
    )
    single_digest = F.max(when(isnull("is_cut"), _digest_segments(array("read"))))
    multi_digest = _digest_segments(
        sort_array(collect_list(when(col("is_cut"), col("read"))))
    )
    aggregated = flagged.groupBy("key").agg(
        coalesce(single_digest, multi_digest).alias("digests"),
        F.sum("n_chars").alias("formatted_chars"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_attachments").alias("n_attachments"),
    )
    return aggregated.select(
        "key.*", "digests.*", "formatted_chars", "n_tokens", "n_attachments"
    )


def _digest_segments(segments: Column) -> Column:
    turns = flatten(segments["turns"])
    loss_text = concat_ws("", segments["learned"])
    return struct(
        size(turns).cast("long").alias("n_turns"),
        sha256(concat_ws("", turns)).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha256(loss_text).alias("loss_sha256"),
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in at least ten documents, and hash each document's remaining text."""
    cleaned = line_dedup.drop_common_lines(
        corpus.load(spark, data_dir, "documents"), 10
    )
    digest = sha256(col("text")).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


REMAINING_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM numbered
),
judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents contaminated with benchmark items, and report the matching spans."""
    docs, benchmark = (
        corpus.load(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_leaks(docs, benchmark).select(
        "doc_id",
        "contaminated",
        total(col("leaks.n_tokens")).alias("n_leaked_tokens"),
        to_json("leaks").alias("leaks"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose three-word shingles overlap by 85% or more."""
    minhash = MinHash(shingle_words=3, min_percent=85)
    return near_dedup.find_near_duplicates(
        corpus.load(spark, data_dir, "documents"), minhash
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on ``docs`` with the labels in ``data_dir``, holding out one third."""
    labels = corpus.load(spark, data_dir, "labels")
    return toxicity.fit_toxicity_model(docs, labels.filter(~corpus.in_fold(1, 3)))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, and flag those held out from training."""
    docs = corpus.load(spark, data_dir, "documents")
    score = train_toxicity_model(spark, docs, data_dir).score().alias("score")
    scored = docs.select("doc_id", corpus.in_fold(1, 3).alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the size of the corpus."""
    return mixing.plan_mix(
        corpus.load(spark, data_dir, "documents"), CYCLIC_MIX_CONFIG
    ).drop("pieces")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and flags, with boilerplate detected per source."""
    return quality.apply_quality_rules(corpus.load(spark, data_dir, "documents")).drop(
        "text"
    )


def compute_stored_token_digests(
    docs: DataFrame, output: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents as token ids, then read back each one's offset, token count and checksum.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    spark = docs.sparkSession
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output = resolve_output_folder(spark, output, "tokens")
    token_output.write_tokens(docs, output, tokenizer_path, END_ID)
    stored = token_output.read_tokens(spark, output)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def token_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the whole corpus as token ids and read it back."""
    return compute_stored_token_digests(
        corpus.load(spark, data_dir, "documents"), output
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on four fifths of the documents and apply it to all of them."""
    docs = corpus.load(spark, data_dir, "documents")
    held_out = corpus.in_fold(0, 5)
    predictions = language_id.identify_languages(
        docs, language_id.fit_language_model(docs.filter(~held_out))
    )
    spans = transform(
        "spans", lambda s: concat_ws(":", s["lang"], s["start"], s["end"])
    )
    formatted_spans = concat_ws(",", spans).alias("spans")
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", formatted_spans
    )
