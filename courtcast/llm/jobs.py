"""Jobs that run the corpus operators on a directory of tables, using production settings.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages``, each stored as
``<name>.parquet``. When an operator outputs text or files, its job reports per-document sizes and
digests so that runs can be compared. Tokenizer files are read from ``TOKENIZER_DIR`` unless a
directory is passed explicitly.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.execution import repartition_small_scan
from courtcast.llm.byte_bpe import ByteBpe
from courtcast.llm.chat import format_chats, extract_masked_text, parse_turns
from courtcast.llm.columns import normalize_whitespace, text_of
from courtcast.llm.exact_search import exact_top_k
from courtcast.llm.graph_search import search_graph
from courtcast.llm.mixing import Mixture, plan_mixture, round_robin_weights
from courtcast.llm.near_duplicates import near_duplicate_classes
from courtcast.llm.neighbor_graph import build_neighbor_graph
from courtcast.llm.substring_dedup import remove_repeated_passages
from courtcast.llm.token_files import read_token_files, write_token_files
from courtcast.llm.tokenizing import TokenizerSpec
from courtcast.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from courtcast.llm.warc import read_warc, write_warc
from courtcast.sources.folders import create_scratch_folder

DEFAULT_MIXTURE = Mixture(round_robin_weights([1, 2, 3]), budget=1.0, max_rate=3.0)
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _get_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def load_byte_tokenizer(tokenizer_dir: str | None = None) -> ByteBpe:
    """Load the byte-level BPE tokenizer used to encode the corpus."""
    return ByteBpe.from_rank_file(_get_tokenizer_path(BPE_RANKS_FILE, tokenizer_dir))


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on 75% of the labels, holding out the rest for evaluation."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), train_labels)


def exact_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by inner product, quantizing to 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return exact_top_k(
        embeddings.filter(F.col("vec_id") % 50 == 0), embeddings, k=5, scale=256
    )


def approximate_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours of every 20th embedding using graph search."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    return search_graph(build_neighbor_graph(embeddings), queries, k=20)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, then read back and verify them and return record metadata."""
    output_path = output_dir or create_scratch_folder(spark, "warc").path
    write_warc(read_table(spark, data_dir, "pages"), output_path, min_revisit_bytes=0)
    output_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return read_warc(spark, output_path).select(*output_columns)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    clusters = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("keep", F.col("doc_id").eqNullSafe(F.col("class_id")))


def export_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, then read back each document's offset, token count and checksum."""
    output_path = output_dir or create_scratch_folder(spark, "tokens").path
    tokenizer_path = _get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    tokenizer = TokenizerSpec.from_file(tokenizer_path, by_words=True)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_path,
        tokenizer,
        END_OF_DOCUMENT,
    )
    tokenized = read_token_files(spark, output_path)
    return tokenized.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, build_toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and return sizes and digests of the resulting turns and masked text.

    Per-segment SHA-256 digests cannot be combined, so each conversation's segments are concatenated
    before hashing.
    """
    formatted = F.col("formatted")
    segment = F.struct(
        F.col("segment").isNull(),
        "segment",
        formatted,
        extract_masked_text(formatted, F.col("loss_spans")).alias("loss"),
    )
    sorted_segments = F.sort_array(F.collect_list(segment)).alias("segments")
    # Repartition by conversation up front so that both aggregations share one shuffle.
    grouped = (
        format_chats(conversations.repartition("conv_id"))
        .groupBy("conv_id")
        .agg(sorted_segments)
    )
    concatenated = {
        name: F.array_join(f"segments.{name}", "") for name in ("formatted", "loss")
    }
    lines = F.transform(
        "turns", lambda t: F.concat_ws("\n", t["role"], t["text"], F.lit(""))
    )
    return (
        grouped.withColumns(concatenated)
        .withColumn("turns", parse_turns(formatted))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            _sha256(F.array_join(lines, "")).alias("turns_sha256"),
            F.length("loss").cast("long").alias("loss_chars"),
            _sha256(F.col("loss")).alias("loss_sha256"),
            F.length(formatted).cast("long").alias("formatted_chars"),
        )
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document and its source's target word count."""
    plan = plan_mixture(read_table(spark, data_dir, "documents"), DEFAULT_MIXTURE)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a digest of the rest."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeated_passages(documents)
    text_digest = _sha256(normalize_whitespace(text_of("text"))).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", text_digest)


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and return digests of the token ids and decoded text."""
    tokenizer = load_byte_tokenizer(tokenizer_dir)
    documents = repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return documents.select(
        "doc_id", tokenizer.encode(F.col("text")).alias("ids")
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(tokenizer.decode(F.col("ids"))).alias("decoded_sha256"),
    )
