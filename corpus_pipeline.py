"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's full output from Parquet, so losing an executor recomputes at
most part of one stage. All stages but the last return the ``documents`` schema. Edge cases are handled
as documented in ``salesfloor.llm``: the first stage drops null and empty texts, the second removes
duplicate rows, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from salesfloor.llm.exact_dedup import drop_copies
from salesfloor.llm.packing import pack_texts
from salesfloor.llm.quality import filter_by_quality
from salesfloor.llm.secret_scan import redact_secrets
from salesfloor.llm.simhash import drop_near_copies
from salesfloor.workspace import LoopState


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers in their language and source."""
    return filter_by_quality(docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id."""
    return drop_copies(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (word 3-gram SimHash, Hamming distance <= 3)."""
    return drop_near_copies(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and update ``n_chars``. No documents are dropped."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all text into training sequences, returning one row per document chunk."""
    return pack_texts(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("exact_dedup", keep_first_copies),
    ("simhash_near_dedup", keep_first_near_copies),
    ("secret_scans", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result in the shared directory."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    state = LoopState()
    for _, stage in STAGES:
        docs = state.store(stage(spark, docs, sf_dir))
    return docs
