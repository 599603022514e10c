"""Pack documents into as few training sequences as possible, without splitting those that fit in one sequence.

Spark counts the pieces of each length, ``packing_plan`` turns that histogram into patterns, and the n-th piece
of a given length is assigned to the n-th slot of that length. Only the histogram is collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.llm.frames import add_group_row_number
from loanloom.llm.packing_plan import MAX_PATTERNS, PackingPlan, plan_sequences
from loanloom.llm.tokens import Tokenization, tokenize_and_split
from loanloom.llm.words import lengths_to_offsets
from loanloom.staging import store
from loanloom.workers import share

SEQUENCE_TOKENS = 2048


def pack_documents(
    documents: DataFrame,
    tokenization: Tokenization,
    capacity: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_patterns: float = MAX_PATTERNS,
) -> DataFrame:
    """Return the rows of ``tokenize_and_split``, each with a ``sequence_id`` and its ``offset`` in that sequence.

    Sequence ids start at 0, and pieces are laid out contiguously from offset 0. Every input row is packed,
    including rows with null or duplicate ids. The result does not depend on input partitioning.
    Set ``with_ids`` to include the token ids that ``assemble_sequences`` needs.
    Empty input produces no pieces. ``max_patterns`` is passed to ``plan_sequences``.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    pieces = store(
        tokenize_and_split(
            documents, tokenization, capacity, with_ids, id_col, text_col
        ),
        "pieces",
    )
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    broadcast_slots = share(
        documents.sparkSession,
        _Places.of(plan_sequences(histogram, max_patterns), histogram),
    )

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence_ids, offsets = broadcast_slots.value.find(
                batch["length"].to_numpy(), batch["turn"].to_numpy()
            )
            assigned = batch.drop_columns("turn").append_column(
                "sequence_id", pa.array(sequence_ids)
            )
            yield assigned.append_column("offset", pa.array(offsets))

    schema = (
        StructType(pieces.schema.fields[:])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return add_group_row_number(
        pieces, "length", ["doc_id", "piece", "ids_crc32"], "turn"
    ).mapInArrow(assign_slots, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces packed ``with_ids`` into one row per sequence, with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


@dataclass(frozen=True)
class _Places:
    """The slots of a packing plan, sorted by length and encoded as runs of the same offset in consecutive sequences.

    There is one run per pattern element, so the size is bounded by the capacity and ``max_patterns``.
    """

    length_starts: np.ndarray
    run_starts: np.ndarray
    first_sequences: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, plan: PackingPlan, histogram: np.ndarray) -> "_Places":
        pattern_sizes = np.array([len(pattern) for pattern in plan], dtype=np.int64)
        repeats = np.array(list(plan.values()), dtype=np.int64)
        lengths = np.array(
            [length for pattern in plan for length in pattern], dtype=np.int64
        )
        pattern_ids = np.repeat(np.arange(len(plan)), pattern_sizes)
        prefix_sums = lengths_to_offsets(lengths)
        offsets = (
            prefix_sums[:-1]
            - prefix_sums[lengths_to_offsets(pattern_sizes)[pattern_ids]]
        )
        order = np.argsort(lengths, kind="stable")
        pattern_ids = pattern_ids[order]
        return cls(
            lengths_to_offsets(histogram),
            lengths_to_offsets(repeats[pattern_ids]),
            lengths_to_offsets(repeats)[pattern_ids],
            offsets[order],
        )

    def find(
        self, lengths: np.ndarray, row_numbers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each piece's sequence id and offset from its length and its row number within that length."""
        slots = self.length_starts[lengths] + row_numbers
        runs = np.searchsorted(self.run_starts, slots, side="right") - 1
        return (
            self.first_sequences[runs] + slots - self.run_starts[runs],
            self.offsets[runs],
        )
