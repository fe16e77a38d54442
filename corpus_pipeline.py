"""Five-stage pipeline that turns raw documents into token IDs for training.

Each stage takes a Spark session, the output of the previous stage, and the input table directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.llm import jobs
from courtcast.llm.mixing import mix_sources
from courtcast.llm.near_duplicates import drop_near_duplicates
from courtcast.llm.substring_dedup import remove_repeated_passages
from courtcast.llm.toxicity import drop_toxic
from courtcast.sources.parquet import checkpoint_step


def filter_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, jobs.build_toxicity_model(spark, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50+ words that appear in an earlier document, and update ``n_chars``."""
    deduped_df = remove_repeated_passages(docs, with_details=False)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so that each source has its target share of words."""
    return mix_sources(docs, jobs.DEFAULT_MIXTURE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``source``, ``token_ids`` and ``n_tokens``."""
    token_ids = jobs.load_byte_tokenizer().encode(F.col("text")).alias("token_ids")
    encoded_df = docs.select("doc_id", "source", token_ids)
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", filter_toxic),
    ("minhash_near_dedup", keep_one_copy),
    ("substring_dedup", cut_repeats),
    ("source_mixing", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet in shared storage."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_step(stage(spark, docs, sf_dir))
    return docs
