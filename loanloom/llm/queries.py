"""Corpus queries over a directory of Parquet tables. Each query takes ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label).
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.sql import literal, literal_array
from loanloom.llm import warc
from loanloom.llm.decontamination import find_contamination
from loanloom.llm.frames import join_lookup
from loanloom.llm.html_text import extract_main_text
from loanloom.llm.languages import train_language_model
from loanloom.llm.near_duplicates import link_documents
from loanloom.llm.neighbours import build_index
from loanloom.llm.packing import pack_documents
from loanloom.llm.quality import train_quality_model
from loanloom.llm.sharding import assign_shards
from loanloom.llm.surrogates import replace_personal_data
from loanloom.llm.tokens import Tokenization
from loanloom.llm.toxicity import train_toxicity_model
from loanloom.llm.vector_codes import compress_vectors
from loanloom.llm.whitening import fit_whitening
from loanloom.session import new_staging_path
from loanloom.sources.readers import read_table
from loanloom.staging import store

MIN_QUALITY = 0.5
MIN_TOXICITY = 0.7
N_SHARDS = 8
N_NEIGHBOURS = 10
QUERY_EVERY = 100
N_COMPONENTS = 4

SURROGATE_KEY_SETTING = "spark.loanloom.surrogates.secret"
_TRIAL_KEY = "public key for trial runs"

_log = logging.getLogger(__name__)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate cluster at a similarity threshold of 0.8."""
    return link_documents(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, with a third of the labels held out from training."""
    documents = read_table(spark, data_dir, "documents")
    model = train_toxicity_model(documents, training_labels(spark, data_dir))
    return _predict(documents, model.score("text"), MIN_TOXICITY)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each page and its length in code points."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0), N_NEIGHBOURS
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of eight shards balanced by byte size and split by language, source and length.

    Identical texts go to the same shard. ``law`` names the balancing metric. ``grown_shard`` is null because a
    byte-balanced layout must be recomputed when the shard count changes.
    """
    metadata = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "lang",
        "source",
        "nvl(octet_length(text), 0) + 1L AS size",
        "crc32(binary(nvl(text, ''))) AS text_crc32",
        "xxhash64(nvl(text, '')) AS text_hash",
    )
    sharded = assign_shards(
        metadata.withColumn("log_size", F.log("size")),
        ["lang", "source", "log_size"],
        weight_col="size",
        id_col="doc_id",
        n_shards=N_SHARDS,
        group_col="text_hash",
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words overlapping benchmark passages and a digest of the matched item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, with a third of the labels held out from training."""
    documents = read_table(spark, data_dir, "documents")
    model = train_quality_model(documents, training_labels(spark, data_dir))
    return _predict(documents, model.score("text"), MIN_QUALITY)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and count the replacements."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(
        documents, get_surrogate_key(spark), count_col="n_replaced"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page as a WARC record to the staging directory, then read the records back and summarise them."""
    path = new_staging_path(spark, "archive")
    warc.write_archive(
        warc.build_page_records(read_table(spark, data_dir, "pages")), path
    )
    return warc.describe_pages(warc.read_archive(spark, path))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each document chunk."""
    return pack_documents(read_table(spark, data_dir, "documents"), word_tokenization())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each embedding onto the top four whitened components and include fit diagnostics.

    ``deviation`` is null if it overflows 64 bits; ``deviation_digits`` holds the value as a string either way.
    """
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    whitening = fit_whitening(embeddings, N_COMPONENTS)
    projected = whitening.apply(embeddings).select(
        "vec_id", whitening.deviation().alias("exact"), "whitened"
    )
    return projected.selectExpr(
        "vec_id", "exact", "posexplode(whitened) AS (axis, place)"
    ).selectExpr(
        "vec_id",
        "axis + 1 AS component",
        f"{whitening.n}L AS n",
        "try_cast(exact AS long) AS deviation",
        "place AS whitened",
        f"double({literal_array(whitening.explained)}[axis]) AS explained",
        f"{literal(whitening.identity_error)} AS identity_error",
        "string(exact) AS deviation_digits",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and span count, with a quarter of the documents held out from training."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang"
    )
    with_holdout_flag = documents.withColumn("held_out", _is_held_out(folds=4, fold=2))
    predictions = train_language_model(
        with_holdout_flag.filter("NOT held_out")
    ).identify(with_holdout_flag)
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "language.lang AS lang_pred",
        "language.score",
        "size(language.spans) AS n_spans",
    )


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's four-byte code, its quantization error and the total error for its label."""
    compression = compress_vectors(
        read_table(spark, data_dir, "embeddings"), keep=["label"]
    )
    label_errors = store(
        compression.codes.groupBy("label").agg(F.sum("error").alias("label_error")),
        "label-errors",
    )
    digest_expr = f"{literal(compression.codebooks.sha256)} AS codebooks_sha256"
    codes = join_lookup(compression.codes, label_errors, ["label"])
    return codes.selectExpr(
        "vec_id", "lower(hex(code)) AS code", "error", "label_error", digest_expr
    )


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split of the labels. The rest are held out to evaluate the classifiers."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def word_tokenization(tokenizer_dir: str | None = None) -> Tokenization:
    """Return the end-of-word BPE tokenization from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(
            "set TOKENIZER_DIR to the folder that holds word_bpe_49k.json"
        )
    return Tokenization(
        os.path.join(tokenizer_dir, "word_bpe_49k.json"), end_id=0, by_word=True
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret for generating surrogates. If unset, log a warning and use a non-secret default."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        _log.warning(
            "%s is not set, so anyone can test guesses against these surrogates",
            SURROGATE_KEY_SETTING,
        )
    return key or _TRIAL_KEY


def _is_held_out(folds: int = 3, fold: int = 1) -> Column:
    return F.expr(f"nvl(crc32(binary(string(doc_id))) % {folds} = {fold}, false)")


def _predict(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = documents.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
