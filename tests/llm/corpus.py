"""Synthetic corpus generators and shared assertions for document operators."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "id",
    "version",
    "row",
    "content",
    "count",
    "size",
    "node",
    "bucket",
    "a.b",
)


def random_text(seed: int, num_words: int) -> str:
    """Generate synthetic words varied enough to avoid accidental n-gram overlap between texts."""
    rng = random.Random(seed)
    syllables = "ba be bi do du fé ga gü ka ko la li mo na ño pe ra so ti vu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng = random.Random(seed)
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'kept' AS `{name}`" for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(df):
    rows = df.collect()
    assert rows
    assert all(row[name] == "kept" for row in rows for name in CONFLICTING_COLUMNS)
    assert len(set(df.columns)) == len(df.columns)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df):
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(df)
    )
