"""Small test corpora. All texts, names and addresses here are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "aa": ["the", "ing", "wh", "sh", "ed", "ly", "and", "ow"],
    "bb": ["sch", "ung", "keit", "zu", "ä", "pf", "ich", "ver"],
    "cc": ["сто", "ни", "ко", "ва", "ли", "пре", "ть", "ый"],
}
SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "labels": pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}
# Column names that the operators use internally, plus a dotted name that needs quoting and an unhashable map column.
CONFLICTING_COLUMNS = [
    *(
        f"'x' AS {name}"
        for name in "row key score size offset node group length features fingerprint part".split()
    ),
    "1 AS `a.b`",
    "map('k', 1) AS extras",
]


def make_words(seed, n, lang="aa"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)
    ]


def make_prose(seed, n=80, lang="aa"):
    words = make_words(seed, n, lang)
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n, 10)
    )


def make_corrupted_text(seed, n=80):
    """Generate text with one of three kinds of corruption, chosen by ``seed``."""
    words = make_words(seed, n)
    return [
        " ".join(f"{word}###" for word in words),
        " | ".join(words),
        "!! ".join(words[:9] * 9).upper(),
    ][seed % 3]


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(
        [dict(zip(SCHEMAS[name].names, row)) for row in rows], SCHEMAS[name]
    )


def make_dataframe(spark, name, rows):
    """Build a DataFrame from ``rows``, padding short rows with nulls and adding ``CONFLICTING_COLUMNS``."""
    return spark.createDataFrame(make_arrow_table(name, rows)).selectExpr(
        "*", *CONFLICTING_COLUMNS
    )


def write_tables(folder, **tables):
    """Write every corpus table as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def connected_component_labels(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
