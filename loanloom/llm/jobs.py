"""Batch jobs for the corpus operators. Each reads Parquet tables and writes to a new directory.

Documents must have ``doc_id`` and ``text`` columns; other columns are preserved. Jobs never overwrite or delete
data, so they fail if the output path already exists.
"""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from loanloom.functions.sql import to_column, unique_column_name
from loanloom.llm import warc
from loanloom.llm.decontamination import (
    WINDOW_WORDS,
    drop_contaminated,
    find_contamination,
)
from loanloom.llm.frames import join_lookup
from loanloom.llm.html_text import LineBlockRule, extract_main_text
from loanloom.llm.languages import LanguageModel, LanguageSettings, train_language_model
from loanloom.llm.near_duplicates import drop_near_duplicates, join_similar
from loanloom.llm.neighbours import IndexSettings, PermutationIndex, build_index
from loanloom.llm.packing import SEQUENCE_TOKENS, assemble_sequences, pack_documents
from loanloom.llm.quality import FtrlSettings, QualityModel, train_quality_model
from loanloom.llm.queries import N_NEIGHBOURS, SURROGATE_KEY_SETTING
from loanloom.llm.sharding import ROWS_PER_FILE, assign_shards, write_shards
from loanloom.llm.signatures import JaccardRule
from loanloom.llm.surrogates import replace_personal_data
from loanloom.llm.tokens import Tokenization
from loanloom.llm.toxicity import KneserNeySettings, ToxicityModel, train_toxicity_model
from loanloom.llm.vector_codes import (
    Codebooks,
    ProductQuantizationSettings,
    compress_vectors,
)
from loanloom.llm.whitening import Whitening, fit_whitening
from loanloom.staging import ScratchDir


def import_warc(spark: SparkSession, warc_path: str, out_dir: str) -> None:
    """Import WARC records into an archive with deduplicated payloads."""
    with ScratchDir(spark, "warc") as scratch:
        warc.write_archive(
            scratch.store(warc.read_warc_files(spark, warc_path)), out_dir
        )


def export_warc(spark: SparkSession, archive_dir: str, out_dir: str) -> None:
    """Export an archive as gzipped WARC files, reproducing each original record byte for byte."""
    warc.write_warc_files(warc.read_archive(spark, archive_dir), out_dir)


def extract_text(
    spark: SparkSession,
    pages_path: str,
    out_dir: str,
    rule: LineBlockRule = LineBlockRule(),
) -> None:
    """Extract each page's main ``text`` and write the pages without the ``html`` column."""
    extract_main_text(spark.read.parquet(pages_path), rule).drop("html").write.parquet(
        out_dir
    )


def train_quality(
    spark: SparkSession,
    documents_path: str,
    labels_path: str,
    out_dir: str,
    ftrl: FtrlSettings = FtrlSettings(),
) -> None:
    """Fit the quality classifier to the ``quality`` labels and save it."""
    train_quality_model(
        spark.read.parquet(documents_path), spark.read.parquet(labels_path), ftrl
    ).save(spark, out_dir)


def train_toxicity(
    spark: SparkSession,
    documents_path: str,
    labels_path: str,
    out_dir: str,
    smoothing: KneserNeySettings = KneserNeySettings(),
) -> None:
    """Fit the toxicity classifier to the ``toxic`` labels and save it."""
    model = train_toxicity_model(
        spark.read.parquet(documents_path), spark.read.parquet(labels_path), smoothing
    )
    model.save(spark, out_dir)


def score_documents(
    spark: SparkSession,
    documents_path: str,
    out_dir: str,
    quality_model: str | None = None,
    toxicity_model: str | None = None,
) -> None:
    """Write the documents with ``quality`` and/or ``toxicity`` scores from the given saved models, in one scan."""
    model_specs = {
        "quality": (QualityModel, quality_model),
        "toxicity": (ToxicityModel, toxicity_model),
    }
    scores = {
        name: model_cls.load(spark, path).score("text")
        for name, (model_cls, path) in model_specs.items()
        if path
    }
    if not scores:
        raise ValueError("give a quality model, a toxicity model or both")
    spark.read.parquet(documents_path).withColumns(scores).write.parquet(out_dir)


def train_languages(
    spark: SparkSession,
    documents_path: str,
    out_dir: str,
    model: LanguageSettings = LanguageSettings(),
) -> None:
    """Fit the language identification model to the documents' ``lang`` labels and save it."""
    train_language_model(spark.read.parquet(documents_path), model).save(spark, out_dir)


def identify_languages(
    spark: SparkSession, documents_path: str, language_model: str, out_dir: str
) -> None:
    """Write the documents with the ``language`` and language spans detected by a saved model."""
    LanguageModel.load(spark, language_model).identify(
        spark.read.parquet(documents_path)
    ).write.parquet(out_dir)


def list_similar(
    spark: SparkSession,
    documents_path: str,
    out_dir: str,
    rule: JaccardRule = JaccardRule(),
) -> None:
    """Write all pairs of similar texts to ``links``, and each document's text class and link count to ``members``."""
    similar = join_similar(spark.read.parquet(documents_path), rule)
    similar.links.write.parquet(f"{out_dir}/links")
    similar.link_counts().write.parquet(f"{out_dir}/members")


def deduplicate(
    spark: SparkSession,
    documents_path: str,
    out_dir: str,
    rule: JaccardRule = JaccardRule(),
) -> None:
    """Write one document per group of exact and near duplicates."""
    drop_near_duplicates(spark.read.parquet(documents_path), rule).write.parquet(
        out_dir
    )


def list_leaks(
    spark: SparkSession,
    documents_path: str,
    benchmark_path: str,
    out_dir: str,
    window_words: int = WINDOW_WORDS,
) -> None:
    """Write a contamination report of each document's overlapping words and the benchmark items they match."""
    matches = find_contamination(
        spark.read.parquet(documents_path),
        spark.read.parquet(benchmark_path),
        window_words,
    )
    matches.filter("n_hit > 0").write.parquet(out_dir)


def decontaminate(
    spark: SparkSession,
    documents_path: str,
    benchmark_path: str,
    out_dir: str,
    window_words: int = WINDOW_WORDS,
) -> None:
    """Write the documents that contain no benchmark passage."""
    clean_df = drop_contaminated(
        spark.read.parquet(documents_path),
        spark.read.parquet(benchmark_path),
        window_words,
    )
    clean_df.write.parquet(out_dir)


def pseudonymize(spark: SparkSession, documents_path: str, out_dir: str) -> None:
    """Write the documents with personal data replaced by surrogates, adding an ``n_replaced`` count.

    The secret key is read from the Spark config ``spark.loanloom.surrogates.secret``. The job fails if it is not set.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        raise ValueError(f"set {SURROGATE_KEY_SETTING} to the key of the surrogates")
    replace_personal_data(
        spark.read.parquet(documents_path), key, count_col="n_replaced"
    ).write.parquet(out_dir)


def shard_documents(
    spark: SparkSession,
    documents_path: str,
    out_dir: str,
    dimensions: tuple[str, ...] = ("lang", "source"),
    target_bytes: int = 1 << 30,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write the documents in shards of about ``target_bytes`` of text, clustered by ``dimensions``."""
    documents = spark.read.parquet(documents_path).drop("shard", "slot")
    id_col = unique_column_name(documents, "serial")
    axis_cols = [f"axis{i}" for i in range(len(dimensions))]
    with ScratchDir(spark, "sharding") as scratch:
        # The partitioning tree only sees metadata. A materialized row ID is the join key, independent of the document ID.
        indexed_df = scratch.store(
            documents.withColumn(id_col, F.monotonically_increasing_id())
        )
        size = F.expr("nvl(octet_length(text), 0) + 1L")
        projected_df = indexed_df.select(
            id_col, size, F.xxhash64("text"), *map(to_column, dimensions)
        )
        metadata = projected_df.toDF(id_col, "size", "text_hash", *axis_cols)
        assignments = assign_shards(
            metadata,
            axis_cols,
            "size",
            id_col,
            target_bytes=target_bytes,
            group_col="text_hash",
        )
        sharded_df = join_lookup(
            indexed_df,
            scratch.store(assignments.select(id_col, "shard", "slot")),
            [id_col],
        )
        write_shards(sharded_df.drop(id_col), out_dir, rows_per_file)


def write_sequences(
    spark: SparkSession,
    documents_path: str,
    tokenizer_file: str,
    out_dir: str,
    end_id: int = 0,
    capacity: int = SEQUENCE_TOKENS,
) -> None:
    """Tokenize the documents and write them as packed training sequences of token IDs."""
    tokenization = Tokenization(tokenizer_file, end_id)
    packed_df = pack_documents(
        spark.read.parquet(documents_path), tokenization, capacity, with_ids=True
    )
    assemble_sequences(packed_df).write.parquet(out_dir)


def index_vectors(
    spark: SparkSession,
    embeddings_path: str,
    out_dir: str,
    index: IndexSettings = IndexSettings(),
) -> None:
    """Build a permutation index over ``vec_id`` and ``embedding``, and save it."""
    build_index(spark.read.parquet(embeddings_path), index).save(spark, out_dir)


def search_vectors(
    spark: SparkSession,
    index_dir: str,
    queries_path: str,
    out_dir: str,
    k: int = N_NEIGHBOURS,
) -> None:
    """Search a saved index and write the ``k`` nearest neighbours of each query vector."""
    PermutationIndex.load(spark, index_dir).search(
        spark.read.parquet(queries_path), k
    ).write.parquet(out_dir)


def train_whitening(
    spark: SparkSession,
    embeddings_path: str,
    out_dir: str,
    n_components: int | None = None,
    scale: int = 256,
) -> None:
    """Fit a whitening transform to the ``embedding`` column and save it."""
    fit_whitening(spark.read.parquet(embeddings_path), n_components, scale).save(
        spark, out_dir
    )


def whiten_vectors(
    spark: SparkSession, embeddings_path: str, whitening: str, out_dir: str
) -> None:
    """Apply a saved whitening transform and write the rows with ``embedding`` replaced by the result."""
    Whitening.load(spark, whitening).apply(
        spark.read.parquet(embeddings_path), name="embedding"
    ).write.parquet(out_dir)


def train_codebooks(
    spark: SparkSession,
    embeddings_path: str,
    out_dir: str,
    code: ProductQuantizationSettings = ProductQuantizationSettings(),
) -> None:
    """Fit codebooks to all embeddings. Write them to ``codebooks``, and each vector's code and error to ``codes``."""
    compression = compress_vectors(spark.read.parquet(embeddings_path), code)
    compression.codes.write.parquet(f"{out_dir}/codes")
    compression.codebooks.save(spark, f"{out_dir}/codebooks")


def encode_vectors(
    spark: SparkSession, embeddings_path: str, codebooks: str, out_dir: str
) -> None:
    """Encode vectors with saved codebooks and write the rows with ``code`` instead of ``embedding``."""
    encoded_df = Codebooks.load(spark, codebooks).encode(
        spark.read.parquet(embeddings_path)
    )
    encoded_df.drop("embedding").write.parquet(out_dir)


def decode_vectors(
    spark: SparkSession, codes_path: str, codebooks: str, out_dir: str
) -> None:
    """Write the rows with an ``embedding`` reconstructed from their ``code``."""
    Codebooks.load(spark, codebooks).decode(
        spark.read.parquet(codes_path)
    ).write.parquet(out_dir)


COMMANDS = (
    import_warc,
    export_warc,
    extract_text,
    train_quality,
    train_toxicity,
    score_documents,
    train_languages,
    identify_languages,
    list_similar,
    deduplicate,
    list_leaks,
    decontaminate,
    pseudonymize,
    shard_documents,
    write_sequences,
    index_vectors,
    search_vectors,
    train_whitening,
    whiten_vectors,
    train_codebooks,
    encode_vectors,
    decode_vectors,
)
