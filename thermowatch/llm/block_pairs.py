"""Verify candidate document pairs by block pair, to avoid shuffling or preprocessing large values once per pair.

Each document has a `node` id, assigned so that similar documents are close together, and a block is a range of node
ids. A pair holds only its two node ids and `blocks`, the key of its block pair. A document is shuffled once to each
block pair that references it.
"""

from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A block holds at most 2**7 documents. Blocks of long documents hold fewer: about 2**16 shingles, or a single document.
_DOCUMENT_BITS = 7
_SHINGLE_BITS = 16

Prepared = TypeVar("Prepared")


def _block_id(document: Column) -> Column:
    bits = F.least(
        F.greatest(_SHINGLE_BITS - F.ceil(F.log2(document["size"])), F.lit(0)),
        F.lit(_DOCUMENT_BITS),
    )
    return F.xxhash64(
        bits, F.call_function("shiftright", document["node"], bits.cast("int"))
    )


def build_pair_columns(left: Column, right: Column) -> list[Column]:
    """Build a pair's `blocks`, `a` and `b` columns from two structs with `node` and `size` fields, in either order."""
    nodes = (left["node"], right["node"])
    block_ids = (_block_id(left), _block_id(right))
    block_pair_key = F.xxhash64(F.least(*block_ids), F.greatest(*block_ids))
    return [
        block_pair_key.alias("blocks"),
        F.least(*nodes).alias("a"),
        F.greatest(*nodes).alias("b"),
    ]


def filter_pairs(
    pairs: DataFrame,
    documents: DataFrame,
    column: str,
    prepare: Callable[[pa.Scalar], Prepared],
    predicate: Callable[[Prepared, Prepared], bool],
) -> DataFrame:
    """Return the pairs whose documents' prepared `column` values satisfy `predicate`, adding `doc_a` and `doc_b`."""

    def filter_group(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_pylist()
        block_pair_key = group["blocks"][0].as_py()
        prepared = dict(zip(nodes, map(prepare, group[column])))
        doc_ids = dict(zip(nodes, group["doc_id"].to_pylist()))
        matches = [
            {
                "blocks": block_pair_key,
                "a": a,
                "b": b,
                "doc_a": doc_ids[a],
                "doc_b": doc_ids[b],
            }
            for a, partners in zip(nodes, group["partners"].to_pylist())
            for b in partners
            if predicate(prepared[a], prepared[b])
        ]
        return pa.Table.from_pylist(
            matches, pa.schema(dict.fromkeys(output_columns, pa.int64()))
        )

    output_columns = ["blocks", "a", "b", "doc_a", "doc_b"]
    endpoints = pairs.select("blocks", "b", F.explode(F.array("a", "b")).alias("node"))
    adjacency = endpoints.groupBy("blocks", "node").agg(
        F.collect_list(F.nullif("b", "node")).alias("partners")
    )
    block_docs = adjacency.join(documents.select("node", "doc_id", column), "node")
    return block_docs.groupBy("blocks").applyInArrow(
        filter_group, ", ".join(f"{name} long" for name in output_columns)
    )
