"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Intermediate and output column names used by the operators.
CONFLICTING_COLUMNS = (
    "variant found_0 found_1 found_2 bucket score pii spans removed_lines removed_spans "
    "kept_bytes dropped key shared digest component kept serial shard piece n_tokens"
).split()
SEPARATOR_WEIGHTS = {" ": 60, ", ": 4, ". ": 4, "\n": 3, "\n\n": 1, " \t": 1}


def create_documents_df(
    spark: SparkSession, rows: Sequence[Document], num_partitions: int = 3
) -> DataFrame:
    """Build an unordered documents DataFrame with extra columns to expose name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    docs = spark.createDataFrame(table).repartition(num_partitions)
    return docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(_to_hashable(row) for row in df.select(*columns).collect())


def _to_hashable(value: object) -> object:
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


class TextGenerator:
    """Generates random text from a small vocabulary with skewed word frequencies."""

    def __init__(self, seed: int, vocabulary: int = 3_000):
        self.chance = random.Random(seed)
        self.vocabulary = [self.word() for _ in range(vocabulary)]

    def word(self) -> str:
        return "".join(
            self.chance.choices("abcdefghiklmnoprstuéß語", k=self.chance.randint(1, 11))
        )

    def words(self, count: int) -> list[str]:
        indices = (
            int(len(self.vocabulary) * self.chance.random() ** 2) for _ in range(count)
        )
        return [self.vocabulary[index] for index in indices]

    def text(self, num_words: int) -> str:
        separators = self.chance.choices(
            list(SEPARATOR_WEIGHTS), SEPARATOR_WEIGHTS.values(), k=num_words
        )
        return "".join(
            word + sep for word, sep in zip(self.words(num_words), separators)
        ).rstrip(" ")

    def edited(self, text: str, num_edits: int) -> str:
        words = text.split(" ")
        for _ in range(num_edits):
            index = self.chance.randrange(len(words))
            words[index : index + self.chance.randint(0, 1)] = [self.word()]
        return " ".join(words)

    def numbered(self, texts: Iterable[str | None]) -> list[Document]:
        texts = list(texts)
        return list(
            zip(self.chance.sample(range(-50, 10 * len(texts)), len(texts)), texts)
        )


def make_edge_case_corpus(seed: int) -> list[Document]:
    """Generate exact and near-duplicates, shared passages, and null, blank, long and repeated rows."""
    generator = TextGenerator(seed)
    rng = generator.chance
    passage = generator.text(70)
    texts = [generator.text(rng.randint(1, 150)) for _ in range(60)]
    texts += [f"{generator.text(9)} {passage} {generator.text(9)}" for _ in range(25)]
    texts += [generator.edited(rng.choice(texts), rng.randint(0, 4)) for _ in range(60)]
    texts += [texts[0]] * 20 + [texts[1].upper(), texts[2] + "\n" + texts[2]]
    texts += [None, None, "", "", " \n\t ", "a" * 300, "a" * 70 + "b"]
    texts += ["\0" * 90, "ab\0" * 40 + "\0" * 60]
    texts += [
        "x" * 49,
        "x" * 49,
        "y" * 50,
        "y" * 50,
        " ".join(generator.words(6_000)) + passage,
    ]
    rows = generator.numbered(texts)
    duplicate_id_rows = [(rows[3][0], texts[70]), (rows[4][0], generator.text(40))]
    return [
        *rows,
        *rows[:6],
        *duplicate_id_rows,
        (None, texts[0]),
        (None, None),
        (2**62, texts[5]),
    ]
