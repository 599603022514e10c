"""Pipeline that cleans raw documents and packs them into training sequences.

Quality filtering runs first to reduce the input to the more expensive stages. PII is replaced only after
deduplication and benchmark decontamination, since both need the original text.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory with the ``labels`` and ``benchmark``
tables. Documents need an integer ``doc_id`` and a ``text`` column, and all stages but the last preserve the input
columns. Texts are never truncated, and empty input produces empty output. See each stage's underlying operator for
how it handles nulls, empty texts and duplicate rows.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.cli import Program, main
from loanloom.functions.sql import unique_column_name
from loanloom.llm.decontamination import drop_contaminated
from loanloom.llm.near_duplicates import drop_near_duplicates
from loanloom.llm.packing import assemble_sequences, pack_documents
from loanloom.llm.quality import train_quality_model
from loanloom.llm.queries import (
    MIN_QUALITY,
    get_surrogate_key,
    training_labels,
    word_tokenization,
)
from loanloom.llm.surrogates import replace_personal_data
from loanloom.llm.tokens import Tokenization
from loanloom.session import new_staging_path
from loanloom.sources.readers import read_table
from loanloom.staging import ScratchDir, store

# Executor heaps are fully grown after the earlier stages, so use a smaller tokenizer cache than in a standalone run.
WORD_CACHE_BYTES = 10 << 20

_log = logging.getLogger(__name__)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled subset of ``docs`` and drop the documents it rejects."""
    model = train_quality_model(docs, training_labels(spark, sf_dir))
    return docs.filter(model.score("text") >= MIN_QUALITY)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars``, if present, for the modified texts."""
    mention_count_col = unique_column_name(docs, "mentions")
    masked_df = replace_personal_data(
        docs, get_surrogate_key(spark), count_col=mention_count_col
    )
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col(mention_count_col) > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        masked_df = masked_df.withColumn("n_chars", n_chars)
    return masked_df.drop(mention_count_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning one row per document chunk."""
    return pack_documents(docs, _build_tokenization())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. The cleaned texts that the chunks reference remain in the staging directory."""
    name, last_stage = STAGES[-1]
    return store(
        last_stage(
            spark,
            clean_documents(spark, sf_dir, new_staging_path(spark, "clean-documents")),
            sf_dir,
        ),
        name,
    )


def build_corpus(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the cleaned ``documents`` and the packed ``sequences`` of token ids for training."""
    cleaned_df = clean_documents(spark, data_dir, f"{out_dir}/documents")
    packed_df = pack_documents(cleaned_df, _build_tokenization(), with_ids=True)
    assemble_sequences(packed_df).write.parquet(f"{out_dir}/sequences")


def clean_documents(spark: SparkSession, sf_dir: str, path: str) -> DataFrame:
    """Run all stages except packing, materializing each result, and write to ``path``, which must not exist."""
    docs, (*filter_stages, (_, last_stage)) = (
        read_table(spark, sf_dir, "documents"),
        STAGES[:-1],
    )
    with ScratchDir(spark, "corpus") as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        last_stage(spark, docs, sf_dir).write.parquet(path)
    _log.info("the cleaned documents are in %s", path)
    return spark.read.parquet(path)


def _build_tokenization() -> Tokenization:
    return replace(word_tokenization(), cache_bytes=WORD_CACHE_BYTES)


if __name__ == "__main__":
    main(
        program=Program(
            "corpus_pipeline",
            "From raw documents to packed training sequences.",
            [build_corpus],
        )
    )
