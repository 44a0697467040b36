"""Exact deduplication using Patricia tries keyed on the full text.

Each key consists of the text's length, hash and bytes. The hash is only used for partitioning and
sorting, so collisions cannot cause false matches. Deduplication runs in two stages: within each
input partition, and again after a shuffle by length and hash. Each distinct text is therefore
shuffled only once per partition, regardless of how many duplicates it has.

Spark's external sort delivers keys to the trie grouped by subtree. After every ``trie_bytes`` of
text, all subtrees except the active one are spilled to the task's output.
"""

import hashlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    desc_nulls_last,
    isnotnull,
    isnull,
    lit,
    lpad,
    octet_length,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from candlemill.llm.corpus import (
    BINARY,
    BOOLEAN,
    split_batches,
    text_bytes,
    select_text_bytes,
)
from candlemill.llm.patricia import Node, PatriciaTrie
from candlemill.schemas import LONG, TEXT, schema_of

KeepPolicy = Literal["smallest", "largest"]

TRIE_BYTES = 8 << 20

# A claim identifies a distinct text within one input partition. Only its highest-priority row,
# the candidate, carries the text and group size.
_CANDIDATES_SCHEMA = schema_of(
    doc_id=LONG, claim=LONG, group_size=LONG, prefix=BINARY, text=BINARY
)
_RESULTS_SCHEMA = schema_of(
    doc_id=LONG,
    claim=LONG,
    group_size=LONG,
    keep_id=LONG,
    kept=BOOLEAN,
    text_sha256=TEXT,
)


class _RowPriority(NamedTuple):
    """Sort key for rows with the same text. The row with the smallest key is kept."""

    rank: float
    row_number: int
    doc_id: int | None


def exact_duplicate_groups(
    documents: DataFrame, keep: KeepPolicy = "smallest", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Group rows by identical text and identify the row to keep in each group.

    Returns ``doc_id``, ``keep_id`` (the smallest or largest id with that text), ``group_size``,
    ``kept`` and ``text_sha256`` for every input row. Null and empty texts form one group. Each
    group has exactly one kept row, even if entire rows are duplicated. Null ids sort last.
    """
    texts_df = select_text_bytes(documents).withColumn("prefix", _prefix(col("text")))
    candidates_df = texts_df.sortWithinPartitions(*_sort_columns(keep)).mapInArrow(
        partial(_select_local_candidates, keep=keep, trie_bytes=trie_bytes),
        _CANDIDATES_SCHEMA,
    )
    resolved_df = (
        candidates_df.repartition("prefix", when(isnull("prefix"), col("claim")))
        .sortWithinPartitions(*_sort_columns(keep))
        .mapInArrow(
            partial(_resolve_candidates, keep=keep, trie_bytes=trie_bytes),
            _RESULTS_SCHEMA,
        )
    )

    def fill_from_candidate(name: str) -> Column:
        return F.max(name).over(Window.partitionBy("claim")).alias(name)

    is_kept = coalesce("kept", lit(False)).alias("kept")
    return resolved_df.select(
        "doc_id",
        fill_from_candidate("keep_id"),
        fill_from_candidate("group_size"),
        is_kept,
        fill_from_candidate("text_sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame, keep: KeepPolicy = "smallest", trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Return the rows that :func:`exact_duplicate_groups` marks as kept, using a single shuffle."""
    temp_names = [
        name if name in ("doc_id", "text") else f"other_{index}"
        for index, name in enumerate(documents.columns)
    ]
    df = documents.toDF(*temp_names).withColumns(
        {
            "prefix": _prefix(text_bytes()),
            "had_text": isnotnull("text"),
            "text": text_bytes(),
        }
    )
    deduplicate = partial(_deduplicate_batches, keep=keep, trie_bytes=trie_bytes)
    df = df.sortWithinPartitions(*_sort_columns(keep)).mapInArrow(
        deduplicate, df.schema
    )
    df = df.repartition("prefix")
    df = df.sortWithinPartitions(*_sort_columns(keep)).mapInArrow(
        deduplicate, df.schema
    )
    restored_df = df.withColumn(
        "text", when(col("had_text"), col("text").cast("string"))
    )
    return restored_df.select(*temp_names).toDF(*documents.columns)


def _prefix(text: Column) -> Column:
    """Build the 12-byte length and hash prefix used as the partition key and trie subtree key."""
    length = F.hex(octet_length(text))
    digest = F.hex(xxhash64(text))
    return unhex(concat(lpad(length, 8, "0"), lpad(digest, 16, "0")))


def _sort_columns(keep: KeepPolicy) -> list[Column]:
    """Order by prefix, then by priority, so rows can be kept or dropped in a single pass."""
    direction = {"smallest": asc_nulls_last, "largest": desc_nulls_last}[keep]
    return [col("prefix"), direction("doc_id")]


class _DedupTrie:
    """A trie that deduplicates sorted batches of ``prefix``, ``text`` and ``doc_id``."""

    def __init__(self, keep: KeepPolicy):
        self._trie = PatriciaTrie()
        self._sign = 1 if keep == "smallest" else -1
        self._row_number = TaskContext.get().partitionId() << 36
        self._open_prefix = None

    def insert(self, batch: pa.RecordBatch) -> Iterator[tuple[Node, bool]]:
        """Insert each row, yielding its terminal node and whether the row is kept."""
        columns = (batch[name].to_pylist() for name in ("prefix", "text", "doc_id"))
        for prefix, text, doc_id in zip(*columns):
            self._open_prefix, self._row_number = prefix, self._row_number + 1
            rank = float("inf") if doc_id is None else self._sign * doc_id
            priority = _RowPriority(rank, self._row_number, doc_id)
            node = self._trie.insert(prefix + text, priority)
            yield node, node.smallest is priority

    def spill(
        self, everything: bool = False
    ) -> Iterator[tuple[Node, dict[str, bytes]]]:
        """Yield the terminal nodes that no later row can match, with their prefix and text."""
        for key, node in self._trie.spill(None if everything else self._open_prefix):
            prefix_len = len(self._open_prefix)
            yield node, {"prefix": key[:prefix_len], "text": key[prefix_len:]}


def _deduplicate_batches(
    batches: Iterator[pa.RecordBatch], keep: KeepPolicy, trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    trie = _DedupTrie(keep)
    for batch in split_batches(batches, trie_bytes):
        yield batch.filter(pa.array([is_kept for _, is_kept in trie.insert(batch)]))
        list(trie.spill())


def _select_local_candidates(
    batches: Iterator[pa.RecordBatch], keep: KeepPolicy, trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit a partition's candidates with their group sizes, and its duplicates without text."""
    trie, group_sizes = _DedupTrie(keep), Counter()

    def to_candidates(spilled: Iterator[tuple[Node, dict]]) -> Iterator[dict]:
        for node, fields in spilled:
            _, claim_id, doc_id = node.smallest
            yield {
                **fields,
                "doc_id": doc_id,
                "claim": claim_id,
                "group_size": group_sizes.pop(node),
            }

    for batch in split_batches(batches, trie_bytes):
        duplicates = []
        for (node, is_kept), doc_id in zip(
            trie.insert(batch), batch["doc_id"].to_pylist()
        ):
            group_sizes[node] += 1
            if not is_kept:
                duplicates.append({"doc_id": doc_id, "claim": node.smallest.row_number})
        yield _records_to_batch(
            [*duplicates, *to_candidates(trie.spill())], _CANDIDATES_SCHEMA
        )
    yield _records_to_batch(
        list(to_candidates(trie.spill(everything=True))), _CANDIDATES_SCHEMA
    )


def _resolve_candidates(
    batches: Iterator[pa.RecordBatch], keep: KeepPolicy, trie_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Select the row to keep for each text from its candidates (at most one per input partition).

    Rows already identified as duplicates pass through.
    """
    trie = _DedupTrie(keep)
    candidates_by_node = defaultdict(list)

    def to_results(spilled: Iterator[tuple[Node, dict]]) -> Iterator[dict]:
        for node, fields in spilled:
            candidates = candidates_by_node.pop(node)
            group_fields = {
                "keep_id": node.smallest.doc_id,
                "group_size": sum(candidate["group_size"] for candidate in candidates),
                "text_sha256": hashlib.sha256(fields["text"]).hexdigest(),
            }
            yield from (candidate | group_fields for candidate in candidates)

    for batch in split_batches(batches, trie_bytes):
        duplicates = (
            batch.filter(batch["text"].is_null())
            .select(["doc_id", "claim"])
            .to_pylist()
        )
        candidates = batch.filter(batch["text"].is_valid())
        records = candidates.select(["doc_id", "claim", "group_size"]).to_pylist()
        for (node, is_kept), candidate in zip(trie.insert(candidates), records):
            candidates_by_node[node].append(candidate | {"kept": is_kept})
        yield _records_to_batch(
            [*duplicates, *to_results(trie.spill())], _RESULTS_SCHEMA
        )
    yield _records_to_batch(
        list(to_results(trie.spill(everything=True))), _RESULTS_SCHEMA
    )


def _records_to_batch(records: list[dict], schema: StructType) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(records, to_arrow_schema(schema))
