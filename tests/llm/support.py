"""Small test corpora. All text is synthetic."""

from collections.abc import Hashable, Iterable
from functools import cache
from random import Random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from scanledger.llm.tokenizer import vocabulary_file

type Document = tuple[int | None, str | None]

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"

# Names that collide with the operators' temporary columns, plus some that require quoting.
CONFLICTING_COLUMNS = (
    "version",
    "key",
    "node",
    "count",
    "row",
    "lot",
    "first",
    "size",
    "digest",
    "a.b",
    "odd `name`",
)


def generate_text(
    seed: Hashable, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, word: str = "changed") -> str:
    """Replace the words at the given positions with ``word``."""
    return " ".join(
        word if index in positions else original
        for index, original in enumerate(text.split(" "))
    )


EDGE_CASE_DOCUMENTS: list[Document] = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\v\f"),
    (904, "12 345 #!"),
    (905, "Été\u00a0ΟΔΟΣ 中文 😀\x00 e\u0301 <|endoftext|>\u2028fin"),
    (906, generate_text("very long", 60_000)),
    (907, "x" * 20_000),
    *[(908, generate_text("repeated row", 70))] * 2,
    (909, generate_text("one id", 70)),
    (909, generate_text("two texts", 70)),
    (None, generate_text("no id", 70)),
    (-(2**63), generate_text("lowest id", 30)),
    (2**63 - 1, generate_text("highest id", 30)),
]


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add `CONFLICTING_COLUMNS` and ``extra_columns`` to ``df``, all set to "extra"."""
    return df.withColumns(
        {name: lit("extra") for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def documents(spark, rows: Iterable[Document], *extra_columns: str) -> DataFrame:
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3),
        *extra_columns,
    )


def assert_extra_columns_preserved(rows: Iterable) -> None:
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"extra"}


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple[Hashable, Hashable]]
) -> dict[Hashable, set]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_file(name))


def reference_token_ids(name: str, text: str | None, eos_token_id: int) -> list[int]:
    return [
        *library_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]
