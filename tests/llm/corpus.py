"""Small test corpora. All texts are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

WORDS = "the of and to river stone mill tide wheel grain flour señor über été 水 車 boat dawn rope salt".split()

# Column names that operators use internally.
CONFLICTING_COLUMNS = [
    "document",
    "row",
    "node",
    "bucket",
    "digest",
    "kept",
    "n_words",
    "size",
    "position",
    "removed",
    "removed_lines",
    "block",
    "ids",
    "first",
    "origin",
    "n_tokens",
    "count",
    "draw",
    "a.b",
]


def prose(seed: int, count: int = 40) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=count))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return (doc_id, text) rows covering nulls; empty, blank and very long texts; and duplicate texts, rows and ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\v\f "),
        (4, "one"),
        (5, prose(5)),
        (5, prose(5)),
        (6, prose(5)),
        (7, prose(7)),
        (7, prose(70)),
        (None, prose(8)),
        (None, prose(7)),
        (None, None),
        (-9, f"{prose(9)}\n\n{prose(9)}\r\n\u00a0\u2003 x\x00y 🙂 <|endoftext|> it's"),
        (1 << 40, "\n".join(prose(seed, 300) for seed in range(100, 300))),
    ]


def create_documents_df(spark, rows, num_partitions: int = 3, **extra_columns):
    """Create a DataFrame from (doc_id, text) rows, adding columns that collide with operators' internal names."""
    columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": pa.array([text for _, text in rows], pa.string()),
        **{
            name: pa.array([name] * len(rows), pa.string())
            for name in CONFLICTING_COLUMNS
        },
        **{
            name: pa.array(values, pa.string())
            for name, values in extra_columns.items()
        },
    }
    return spark.createDataFrame(pa.table(columns)).repartition(num_partitions)


def read_document_rows(tables_dir: str) -> list[tuple[int, str | None]]:
    table = pq.read_table(f"{tables_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def order_of(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def find_connected_components(nodes, has_edge) -> dict:
    """Map each node to its connected component using brute-force pairwise comparison."""
    components = {node: {node} for node in nodes}
    for i, node in enumerate(node_list := list(components)):
        for other in node_list[:i]:
            if components[node] is not components[other] and has_edge(node, other):
                merged = components[node] | components[other]
                components.update(dict.fromkeys(merged, merged))
    return components


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
