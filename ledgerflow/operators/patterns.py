"""Finding many literal patterns in one pass over each text."""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Patterns that one automaton may hold, and their characters; about 50 bytes of each task's memory a character.
MOST_PATTERNS = 200_000
MOST_CHARACTERS = 4_000_000


def bounded_patterns(patterns: DataFrame) -> list[str] | None:
    """The values of a one-column table, or None if they are too many for one automaton."""
    found = [r[0] for r in patterns.limit(MOST_PATTERNS + 1).collect()]
    return found if len(found) <= MOST_PATTERNS and sum(map(len, found)) <= MOST_CHARACTERS else None


def patterns_in_texts(rows: DataFrame, text: str, patterns: list[str], name: str) -> DataFrame:
    """Each row of ``rows`` with each of the distinct patterns that its text contains, as column ``name``.

    A pattern that occurs several times in a text counts once; the empty pattern is in
    every text but NULL. Every task builds the automaton of all patterns and
    reads its texts once, so no text is shuffled, however many patterns there are.
    """
    shared = rows.sparkSession.sparkContext.broadcast(patterns)
    place = rows.columns.index(text)
    schema = T.StructType([*rows.schema.fields, T.StructField(name, T.StringType())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = ahocorasick.Automaton()
        for pattern in shared.value:
            if pattern:
                automaton.add_word(pattern, pattern)
        if len(automaton):
            automaton.make_automaton()
        everywhere = {""} & set(shared.value)
        for batch in batches:
            row, found = [], []
            for i, value in enumerate(batch.column(place).to_pylist()):
                if value is not None:
                    own = everywhere | {p for _, p in automaton.iter(value)} if len(automaton) else everywhere
                    row += [i] * len(own)
                    found += own
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(row, pa.int64())).columns, pa.array(found, pa.string())], schema.names)

    return rows.mapInArrow(find, schema)
