"""End-to-end CLI tests for the corpus jobs. All texts and personal data are synthetic."""

import random
from collections import Counter
from collections.abc import Callable
from itertools import count

import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from loanloom.cli import parse_command
from loanloom.llm import warc
from loanloom.llm.__main__ import CORPUS_CLI
from loanloom.llm.neighbours import IndexSettings, PermutationIndex
from loanloom.llm.queries import SURROGATE_KEY_SETTING, word_tokenization
from tests.llm.test_classifiers import generate_text

DOCUMENT_SCHEMA = "doc_id long, text string"


@pytest.fixture
def new_path(tmp_path) -> Callable[[], str]:
    counter = count()
    return lambda: str(tmp_path / str(next(counter)))


@pytest.fixture
def saved(frame, new_path) -> Callable[[list, str], str]:
    """Provide a helper that writes rows to Parquet and returns the path."""

    def write_parquet(rows: list, schema: str) -> str:
        path = new_path()
        frame(rows, schema).write.parquet(path)
        return path

    return write_parquet


@pytest.fixture
def run(spark, new_path) -> Callable[[str], str]:
    """Provide a helper that runs a CLI command and returns its output directory."""

    def run_command(command: str, out_dir: str | None = None) -> str:
        job, arguments = parse_command(
            [*command.split(), "--out-dir", out_dir or new_path()], CORPUS_CLI
        )
        job(spark, **arguments)
        return arguments["out_dir"]

    return run_command


@pytest.fixture
def read(spark) -> Callable[[str], list]:
    return lambda path: sorted(spark.read.parquet(path).collect())


def test_warc_import_export_round_trip(spark, frame, new_path, run):
    pages = [
        (n, f"https://example.org/{n}", "<p>é</p>" * (200 if n else 1))
        for n in range(3)
    ]
    records_df = warc.build_page_records(
        frame(pages, "page_id long, url string, html string")
    )
    warc_path = new_path()
    warc.write_warc_files(records_df, warc_path)
    archive_dir = run(f"import-warc --warc-path {warc_path}")
    export_dir = run(f"export-warc --archive-dir {archive_dir}")
    assert sorted(warc.read_warc_files(spark, export_dir).collect()) == sorted(
        records_df.collect()
    )


def test_extract_text_writes_output_and_refuses_to_overwrite(saved, run, read):
    pages_path = saved(
        [(1, "<nav>Home</nav><p>Tea &amp; cake</p>"), (2, None)],
        "page_id long, html string",
    )
    out_dir = run(f"extract-text --pages-path {pages_path}")
    with pytest.raises(AnalysisException, match="already exists"):
        run(f"extract-text --pages-path {pages_path}", out_dir)
    assert read(out_dir) == [(1, "Tea & cake"), (2, "")]


def test_saved_models_score_new_documents(saved, run, read):
    rng = random.Random(0)

    def make_text(n: int) -> str:
        return generate_text(
            rng, *["$$$ !!!"] * (20 * (n % 2)), *["grobnak"] * (3 * (n % 3 == 0))
        )

    documents_path = saved([(n, make_text(n)) for n in range(240)], DOCUMENT_SCHEMA)
    labels_path = saved(
        [(n, 1 - n % 2, int(n % 3 == 0)) for n in range(240)],
        "doc_id long, quality int, toxic int",
    )
    quality_model_dir = run(
        f"train-quality --documents-path {documents_path} --labels-path {labels_path} --ftrl.feature-bits 14"
    )
    toxicity_model_dir = run(
        f"train-toxicity --documents-path {documents_path} --labels-path {labels_path}"
    )

    score_command = f"score-documents --documents-path {saved([(n, make_text(n)) for n in range(12)], DOCUMENT_SCHEMA)}"
    scored_rows = read(
        run(
            f"{score_command} --quality-model {quality_model_dir} --toxicity-model {toxicity_model_dir}"
        )
    )
    predictions = [(row.quality >= 0.5, row.toxicity >= 0.7) for row in scored_rows]
    assert predictions == [(n % 2 == 0, n % 3 == 0) for n in range(12)]
    with pytest.raises(ValueError, match="holds no quality model"):
        run(f"{score_command} --quality-model {toxicity_model_dir}")
    with pytest.raises(ValueError, match="give a quality model"):
        run(score_command)


def test_lists_and_drops_near_duplicates(saved, run, read):
    rows = [(1, "a b c d e"), (2, "a b c d"), (3, "A B C D"), (4, "x y")]
    options = f"--documents-path {saved(rows, DOCUMENT_SCHEMA)} --rule.shingle-words 1"
    out_dir = run(f"list-similar {options}")
    assert read(f"{out_dir}/links") == [(1, 2, 4, 5)]
    assert read(f"{out_dir}/members") == [
        (1, 5, 1, 2),
        (2, 4, 2, 2),
        (3, 4, 2, 2),
        (4, 2, 4, 0),
    ]
    assert read(run(f"deduplicate {options}")) == [rows[0], rows[3]]


def test_lists_and_drops_contaminated_documents(saved, run, read):
    rows = [(1, "so one two three"), (2, "one two four")]
    benchmark_path = saved([(9, "zero one two three")], "item_id long, text string")
    options = f"--documents-path {saved(rows, DOCUMENT_SCHEMA)} --benchmark-path {benchmark_path} --window-words 3"
    assert read(run(f"list-leaks {options}")) == [(1, 4, 3, [(1, 4)], [9])]
    assert read(run(f"decontaminate {options}")) == rows[1:]


def test_pseudonymize_requires_key(spark, saved, run, read):
    command = f"pseudonymize --documents-path {saved([(1, 'Write to jo@example.org')], DOCUMENT_SCHEMA)}"
    with pytest.raises(ValueError, match=SURROGATE_KEY_SETTING):
        run(command)
    spark.conf.set(SURROGATE_KEY_SETTING, "test key")
    try:
        (row,) = read(run(command))
    finally:
        spark.conf.unset(SURROGATE_KEY_SETTING)
    assert (
        row.n_replaced == 1
        and row.text.startswith("Write to ")
        and "jo@example" not in row.text
    )


def test_sharding_preserves_rows_with_duplicate_and_null_ids(spark, saved, run):
    rows = [
        (n % 5 or None, f"text {n % 150:04}", "en" if n % 3 else None, n % 150)
        for n in range(200)
    ]
    documents_path = saved(rows, f"{DOCUMENT_SCHEMA}, lang string, serial int")
    shards_dir = run(
        f"shard-documents --documents-path {documents_path} --dimensions lang --target-bytes 500"
    )
    output_rows = spark.read.parquet(shards_dir).collect()
    assert Counter(row[:4] for row in output_rows) == Counter(rows)
    assert Counter(row.shard for row in output_rows) == pytest.approx(
        dict.fromkeys(range(4), 50), abs=2
    )


def test_packed_sequences_contain_document_tokens(saved, run, read):
    texts = {1: "one small step", 2: "and another", 3: None}
    tokenizer_path = word_tokenization().path
    documents_path = saved(list(texts.items()), DOCUMENT_SCHEMA)
    (sequence,) = read(
        run(
            f"write-sequences --documents-path {documents_path} --tokenizer-file {tokenizer_path} --capacity 16"
        )
    )
    encode = Tokenizer.from_file(tokenizer_path).encode
    expected = [
        [*encode(texts[n] or "", add_special_tokens=False).ids, 0]
        for n in sequence.doc_ids
    ]
    assert sorted(sequence.doc_ids) == [1, 2, 3] and sequence.ids == sum(expected, [])


def test_saved_index_finds_neighbours_for_new_queries(spark, saved, run, read):
    schema = "vec_id long, embedding array<double>"
    embeddings_path = saved([(n, [float(n), 1.0]) for n in range(50)], schema)
    index_dir = run(
        f"index-vectors --embeddings-path {embeddings_path} --index.shard-vectors 20"
    )
    assert PermutationIndex.load(spark, index_dir).settings == IndexSettings(
        shard_vectors=20
    )
    results_dir = run(
        f"search-vectors --index-dir {index_dir} --queries-path {saved([(99, [7.25, 1.0])], schema)} --k 2"
    )
    assert read(results_dir) == [(99, 1, 7, 0.25), (99, 2, 8, 0.75)]


def test_saved_language_model_classifies_new_documents(saved, run, read):
    training_path = saved(
        [(1, "the cat and the dog", "en"), (2, "кошка и собака", "ru")],
        f"{DOCUMENT_SCHEMA}, lang string",
    )
    model_dir = run(
        f"train-languages --documents-path {training_path} --model.feature-bits 10"
    )
    documents_path = saved([(1, "собака"), (2, "a dog")], DOCUMENT_SCHEMA)
    predictions = read(
        run(
            f"identify-languages --documents-path {documents_path} --language-model {model_dir}"
        )
    )
    assert [row.language.lang for row in predictions] == ["ru", "en"]


def test_saved_whitening_and_codebooks_apply_to_new_vectors(saved, run, read):
    schema = "vec_id long, embedding array<double>"
    training_path = saved([(1, [1.0, 0.0]), (2, [5.0, 0.0])], schema)
    unseen_path = saved([(9, [7.0, 1.0])], schema)
    whitening_dir = run(
        f"train-whitening --embeddings-path {training_path} --n-components 1"
    )
    assert read(
        run(
            f"whiten-vectors --embeddings-path {unseen_path} --whitening {whitening_dir}"
        )
    ) == [(9, [2.0])]

    model_dir = run(
        f"train-codebooks --embeddings-path {training_path} --code.n-parts 1 --code.n-rounds 1 --code.scale 2"
    )
    assert read(f"{model_dir}/codes") == [(1, b"\x00", 0), (2, b"\x01", 0)]
    codes_dir = run(
        f"encode-vectors --embeddings-path {unseen_path} --codebooks {model_dir}/codebooks"
    )
    decoded_dir = run(
        f"decode-vectors --codes-path {codes_dir} --codebooks {model_dir}/codebooks"
    )
    assert read(decoded_dir) == [(9, b"\x01", [5.25, 0.25])]
