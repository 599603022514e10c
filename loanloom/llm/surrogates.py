"""Pseudonymize PII with keyed surrogates, using only Spark built-in functions.

Each entity maps to one surrogate across the corpus, so references to the same person or account stay consistent.
A surrogate never collides with another surrogate or real value of its kind, so distinct entities stay distinct.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.sql import named, quoted, to_column, unique_column_name
from loanloom.llm.entities import classify_mention, build_mention_pattern
from loanloom.llm.frames import join_lookup, join_sparse_lookup, select_texts
from loanloom.llm.people import (
    extract_person_names,
    infer_gender,
    extract_name_words,
    extract_candidate_names,
)
from loanloom.llm.surrogate_values import (
    canonicalize_mention,
    hmac_sha256,
    format_surrogate,
    generate_surrogate,
)
from loanloom.staging import ScratchDir, store

# The text hash disambiguates rows with duplicate or null ids.
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_ENTITY_KEYS = ["kind", "value"]


def replace_personal_data(
    documents: DataFrame,
    key: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_col: str | None = None,
) -> DataFrame:
    """Replace each detected PII mention in ``documents`` with a surrogate, preserving all rows and columns.

    Detects person names and the kinds in ``entities.PII_PATTERNS``. The result is deterministic for a given ``key``
    and corpus; without the key a surrogate reveals nothing about the original beyond its format. The key is
    part of the query plan, so event logs are as sensitive as the key. If ``count_col`` is set, the number of
    mentions is written to it, overwriting any existing column of that name.

    Null texts, empty texts and texts without mentions are returned unchanged, and empty input gives empty output.
    Long texts are scanned in full. Rows with a duplicate or null id are each rewritten based on their own text.
    """
    if not key:
        raise ValueError("surrogates need a key")
    hash_col = unique_column_name(documents, "text_hash")
    edit_col = unique_column_name(documents, "edit")
    with ScratchDir(documents.sparkSession, "surrogates") as scratch:
        texts = select_texts(documents, id_col, text_col).withColumn(
            "text_hash", F.xxhash64("text")
        )
        people = scratch.store(find_people_by_document(texts, scratch))
        mentions = scratch.store(
            find_mentions(join_sparse_lookup(texts, people, _DOCUMENT_KEYS))
        )
        with_surrogates = join_lookup(
            mentions,
            assign_surrogates(mentions.dropna(subset="kind"), key, scratch),
            _ENTITY_KEYS,
        )
        formatted = F.when(
            F.col("kind").isNotNull(),
            format_surrogate(F.col("kind"), F.col("mention"), F.col("surrogate")),
        )
        by_document = with_surrogates.withColumn("new", formatted).groupBy(
            *_DOCUMENT_KEYS
        )
        edit_lists = by_document.agg(
            *named(
                found="sort_array(collect_set(struct(place, new, nvl(new, mention) AS text)))"
            )
        )
        edits = join_lookup(
            edit_lists, people.drop("people"), _DOCUMENT_KEYS
        ).selectExpr(
            *_DOCUMENT_KEYS,
            "struct(names, found.text, size(array_compact(found.new)) AS n)",
        )
        edits = store(edits.toDF(id_col, hash_col, edit_col), "edits")

    text = to_column(text_col)
    replacements = F.col(edit_col)["text"]
    segments = F.split(text, build_mention_pattern(F.col(edit_col)["names"]))
    rewritten = F.array_join(
        F.zip_with(
            segments, replacements, lambda segment, new: F.concat_ws("", segment, new)
        ),
        "",
    )
    updates = {text_col: F.when(replacements.isNull(), text).otherwise(rewritten)}
    if count_col:
        updates[count_col] = F.nvl(F.col(edit_col)["n"], F.lit(0))
    hashed = documents.withColumn(hash_col, F.xxhash64(quoted(text_col)))
    return (
        join_sparse_lookup(hashed, edits, [id_col, hash_col])
        .withColumns(updates)
        .drop(hash_col, edit_col)
    )


def find_people_by_document(texts: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the person names as written (``people``) and their words (``names``) for each document that has any.

    A full name recognized in one document is matched in all of them, even where there are no context cues.
    """
    text = F.col("text")
    name_lists = F.posexplode(
        F.array(extract_candidate_names(text), extract_person_names(text))
    ).alias("is_sure", "persons")
    extracted = texts.select(*_DOCUMENT_KEYS, name_lists).selectExpr(
        *_DOCUMENT_KEYS, "is_sure", "explode(persons) AS person"
    )
    tokenized = extracted.withColumn("words", extract_name_words(F.col("person")))
    full_name = "IF(size(words) > 1 OR person = get(words, 0), lower(words[0] || ' ' || element_at(words, -1)), NULL)"
    candidates = scratch.store(tokenized.selectExpr("*", f"{full_name} AS full_name"))
    high_confidence = candidates.filter("is_sure = 1")
    known_names = scratch.store(high_confidence.select("full_name").dropna().distinct())
    confirmed = high_confidence.union(
        join_lookup(
            candidates.filter("is_sure = 0"), known_names, ["full_name"], "left_semi"
        )
    )
    aggregations = named(
        people="collect_set(person)",
        names="array_distinct(flatten(collect_set(words)))",
    )
    return confirmed.groupBy(*_DOCUMENT_KEYS).agg(*aggregations)


def find_mentions(texts: DataFrame) -> DataFrame:
    """Return one row per match, with its document keys, ``place``, ``kind``, ``value`` and ``gender``.

    ``texts`` must already be joined with the output of ``find_people_by_document``.
    """
    mention, kind = F.col("mention"), F.col("kind")
    matches = F.call_function(
        "regexp_extract_all",
        F.col("text"),
        build_mention_pattern(F.col("names")),
        F.lit(0),
    )
    with_upper_names = texts.withColumn(
        "capitals", F.transform("names", lambda name: F.upper(name))
    )
    mentions = with_upper_names.select(
        *_DOCUMENT_KEYS,
        "people",
        "capitals",
        F.posexplode(matches).alias("place", "mention"),
    )
    classified = mentions.withColumn(
        "kind",
        classify_mention(mention, F.array_contains("capitals", F.upper(mention))),
    )
    gender = F.when(kind == "name", infer_gender(mention, F.col("people")))
    return classified.withColumns(
        {"value": canonicalize_mention(kind, mention), "gender": gender}
    ).drop("people", "capitals")


def assign_surrogates(mentions: DataFrame, key: str, scratch: ScratchDir) -> DataFrame:
    """Assign a unique surrogate to each entity, returning ``kind``, ``value`` and ``surrogate``.

    Each iteration generates a candidate per pending entity. It is rejected if it collides with a real value, an assigned
    surrogate, or the candidate of an entity with a smaller HMAC. Rejected entities are retried until all are assigned.
    """
    pending = scratch.store(
        mentions.groupBy(*_ENTITY_KEYS).agg(
            F.min("gender").alias("gender"), F.lit(0).alias("attempt")
        )
    )
    real_values = pending.selectExpr("kind", "value AS surrogate")
    assigned = pending.selectExpr(*_ENTITY_KEYS, "value AS surrogate").limit(0)

    seed = hmac_sha256(key.encode(), F.concat_ws(":", "kind", "attempt", "value"))
    candidate = generate_surrogate(
        *map(F.col, (*_ENTITY_KEYS, "gender", "seed", "attempt"))
    )
    is_first = (
        F.row_number().over(
            Window.partitionBy("kind", "surrogate").orderBy(F.asc_nulls_first("seed"))
        )
        == 1
    )
    while pending.count():
        candidates = pending.withColumn("seed", seed).withColumn("surrogate", candidate)
        with_reserved = candidates.unionByName(
            real_values.union(assigned.drop("value")), allowMissingColumns=True
        )
        checked = scratch.store(
            with_reserved.withColumn("granted", is_first)
            .filter("value IS NOT NULL")
            .drop("seed")
        )
        assigned = assigned.union(
            checked.filter("granted").select(*_ENTITY_KEYS, "surrogate")
        )
        pending = checked.filter("NOT granted").selectExpr(
            *_ENTITY_KEYS, "gender", "attempt + 1 AS attempt"
        )
    return assigned
