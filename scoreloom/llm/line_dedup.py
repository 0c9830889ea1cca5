"""Incremental, reversible line deduplication across documents.

A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. The smallest doc_id containing a key
owns it and keeps every occurrence; the line is dropped from all other documents. Keys shorter than `min_chars`
are not deduplicated. Keys are compared by a 128-bit hash.

A `LineIndex` consists of three tables, none of which stores text:

- `references`: the documents and line numbers where each key occurs;
- `counts`: each key's exact reference count and owner;
- `filters`: one cuckoo filter per shard, containing the keys with more than one reference.

Most lines are unique. The filters rule those out at a cost of a few bytes per duplicate key, and only filter hits
are looked up in `counts`, which makes the result exact. A key is added to its filter when its count reaches two and
removed when it falls below two. Deleting a document restores its lines in the next document that contains them.
"""

import math
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from scoreloom.llm.cuckoo import CuckooFilter
from scoreloom.llm.documents import (
    document_key,
    select_id_and_text,
    unwrap_rows,
    wrap_rows,
)
from scoreloom.llm.texts import Columns, map_chunks
from scoreloom.operators.joins import broadcast_if_small, salted_lookup_join
from scoreloom.sources.files import StorageFolder
from scoreloom.sources.runs import Run

MIN_KEY_CHARS = 10

_KEY_COLUMNS = ["key_high", "key_low"]
_REFERENCES_SCHEMA = "key_high bigint, key_low bigint, doc_id bigint, text_hash bigint, line_numbers array<int>"
_FILTERS_SCHEMA = "shard bigint, slots binary"
_TABLES = ("references", "counts", "filters")
_MANIFEST = "index.json"
_MIN_SHARDS = 256
_REFERENCES_PER_TASK = 1_000_000


def dedup_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Return doc_id, n_lines (before deduplication), n_dropped and the remaining `text` for each row of `docs`.

    Texts are split on line feeds and never truncated. A null or empty text counts as one empty line and is
    unchanged; a text with every line dropped becomes empty. Rows sharing a doc_id are one document and are not
    deduplicated against each other. Rows with a null doc_id keep all their lines and own no keys. Empty input
    produces empty output.
    """
    index = LineIndex.build(docs, min_chars)
    return index._cleaned(select_id_and_text(docs), index.references).select(
        "doc_id", "n_lines", "n_dropped", "text"
    )


def drop_duplicate_lines(docs: DataFrame, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """Deduplicate `text` as in `dedup_lines`, preserving all rows and other columns of `docs`."""
    index = LineIndex.build(docs, min_chars)
    cleaned = index._cleaned(wrap_rows(docs), index.references)
    return unwrap_rows(
        cleaned.withColumn("row", col("row").withField("text", col("text")))
    )


@dataclass(frozen=True)
class LineIndex:
    """Immutable line index. `insert` and `delete` return a new index, which is session-scoped unless saved.

    Both rewrite the counts table, but avoid shuffling the index as long as Spark can broadcast the batch's keys.
    """

    references: DataFrame
    counts: DataFrame
    filters: DataFrame
    n_shards: int
    min_chars: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        min_chars: int = MIN_KEY_CHARS,
        n_shards: int | None = None,
    ) -> Self:
        """Build an index of `docs`. Set `n_shards` (one per million lines) if the index is expected to grow 100x."""
        run = Run.scratch(docs.sparkSession, "line_index")
        references = run.table(
            "references", lambda: _extract_references(docs, min_chars)
        )
        n_shards = n_shards or max(
            _MIN_SHARDS, math.ceil(references.count() / _REFERENCES_PER_TASK)
        )
        counts = run.table("counts", lambda: _aggregate_counts(_as_counts(references)))
        filters = run.table(
            "filters",
            lambda: _build_filters(counts.withColumn("shard", _shard(n_shards))),
        )
        return cls(references, counts, filters, n_shards, min_chars)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        folder = StorageFolder(spark, path)
        settings = folder.read_json(_MANIFEST)
        return cls(
            *(spark.read.parquet(folder.child(name)) for name in _TABLES), **settings
        )

    def save(self, path: str) -> None:
        """Write the index to a new folder. The manifest is written last, so a partial write cannot be loaded."""
        folder = StorageFolder(self.counts.sparkSession, path)
        for name in _TABLES:
            getattr(self, name).write.parquet(folder.child(name))
        folder.create_json(
            _MANIFEST, {"n_shards": self.n_shards, "min_chars": self.min_chars}
        )

    def insert(self, docs: DataFrame) -> Self:
        """Add documents, reading only their text. Reinserting a document does not change deduplication results."""
        run = Run.scratch(docs.sparkSession, "line_index")
        added = run.table(
            "references", lambda: _extract_references(docs, self.min_chars)
        )
        deltas = run.table("gained", lambda: _aggregate_counts(_as_counts(added)))
        before = run.table(
            "before", lambda: self.counts.join(deltas, _KEY_COLUMNS, "semi")
        )
        return self._updated(
            run,
            self.references.unionByName(added),
            before,
            _aggregate_counts(before.unionByName(deltas)),
        )

    def delete(self, doc_ids: DataFrame) -> Self:
        """Remove the documents listed in the `doc_id` column, as if never inserted. Their text is not required."""
        run = Run.scratch(doc_ids.sparkSession, "line_index")
        ids = doc_ids.select("doc_id")
        remaining = run.table(
            "references", lambda: self.references.join(ids, "doc_id", "anti")
        )
        keys = run.table(
            "keys",
            lambda: self.references.join(ids, "doc_id", "semi")
            .select(*_KEY_COLUMNS)
            .distinct(),
        )
        before = run.table(
            "before", lambda: self.counts.join(keys, _KEY_COLUMNS, "semi")
        )
        recounted = keys.join(
            _aggregate_counts(
                _as_counts(salted_lookup_join(remaining, keys, _KEY_COLUMNS, "semi"))
            ),
            _KEY_COLUMNS,
            "left",
        )
        return self._updated(
            run, remaining, before, recounted.fillna({"n_references": 0})
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Deduplicate a subset of the indexed documents, matching their `dedup_lines` output over the full set."""
        run = Run.scratch(docs.sparkSession, "line_dedup")
        references = run.table(
            "references", lambda: _extract_references(docs, self.min_chars)
        )
        return self._cleaned(select_id_and_text(docs), references).select(
            "doc_id", "n_lines", "n_dropped", "text"
        )

    def _updated(
        self, run: Run, references: DataFrame, before: DataFrame, after: DataFrame
    ) -> Self:
        """Return a new index with the count changes applied. Full filters are rebuilt from the exact counts."""
        previous = before.select(*_KEY_COLUMNS, _is_duplicate().alias("was_repeated"))
        changed = run.table(
            "changed",
            lambda: after.join(previous, _KEY_COLUMNS, "left").fillna(
                {"was_repeated": False}
            ),
        )
        upserts = changed.drop("was_repeated").filter(col("n_references") > 0)
        counts = run.table(
            "counts",
            lambda: self.counts.join(changed, _KEY_COLUMNS, "anti").unionByName(
                upserts
            ),
        )
        filter_updates = changed.filter(
            _is_duplicate() != col("was_repeated")
        ).withColumn("shard", _shard(self.n_shards))
        by_shard = self.filters.groupBy("shard").cogroup(
            filter_updates.groupBy("shard")
        )
        updated = run.table(
            "edited", lambda: by_shard.applyInArrow(_update_filter, _FILTERS_SCHEMA)
        )
        to_rebuild = updated.filter(col("slots").isNull())
        rebuilt = _build_filters(
            counts.withColumn("shard", _shard(self.n_shards)).join(
                to_rebuild, "shard", "semi"
            )
        )
        filters = run.table("filters", lambda: updated.dropna().unionByName(rebuilt))
        return replace(self, references=references, counts=counts, filters=filters)

    def _cleaned(self, docs: DataFrame, references: DataFrame) -> DataFrame:
        owners = self.counts.filter(_is_duplicate()).select(*_KEY_COLUMNS, "owner")
        duplicates = (
            self._suspects(references)
            .join(owners, _KEY_COLUMNS)
            .filter(col("owner") < col("doc_id"))
        )
        dropped = duplicates.groupBy(
            struct("doc_id", "text_hash").alias("document")
        ).agg(flatten(collect_set("line_numbers")).alias("dropped"))
        lines = col("lines")
        retained = transform(
            array_except(sequence(lit(0), size(lines) - 1), "dropped"),
            lambda i: lines[i],
        )
        joined = docs.select("*", document_key()).join(dropped, "document", "left")
        return joined.withColumn(
            "lines", split(coalesce("text", lit("")), "\n")
        ).withColumns(
            {
                "n_lines": size(lines).cast("bigint"),
                "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("bigint"),
                "text": when(col("dropped").isNull(), col("text")).otherwise(
                    array_join(retained, "\n")
                ),
            }
        )

    def _suspects(self, references: DataFrame) -> DataFrame:
        """Return candidate duplicates: the references whose key matches its shard's filter.

        A hot key skews its shard, so each shard is salted (the `lane` column) in proportion to its reference
        count, and its filter is replicated for every salt value.
        """
        probes = references.withColumn("shard", _shard(self.n_shards))
        rows_per_salt = min(
            _REFERENCES_PER_TASK, 1 + 2 * references.count() // self.n_shards
        )
        salt_counts = broadcast_if_small(
            probes.groupBy("shard").agg(
                ceil(count("*") / rows_per_salt).alias("n_lanes")
            )
        )
        probes = probes.join(salt_counts, "shard").withColumn(
            "lane", pmod(xxhash64("doc_id", *_KEY_COLUMNS), "n_lanes")
        )
        salts = explode(sequence(lit(0), col("n_lanes") - 1))
        filters = self.filters.join(salt_counts, "shard").select(
            "shard", "slots", salts.alias("lane")
        )
        by_salt = (
            probes.drop("n_lanes")
            .groupBy("shard", "lane")
            .cogroup(filters.groupBy("shard", "lane"))
        )
        return by_salt.applyInArrow(_probe_filter, _REFERENCES_SCHEMA)


def _extract_references(docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_lines(chunk: pa.RecordBatch) -> Columns:
        digests, row_indices, line_numbers = [], [], []
        for row_idx, text in enumerate(
            chunk["text"].cast(pa.large_binary()).to_pylist()
        ):
            lines_by_key = {}
            for line_number, key in enumerate(
                map(bytes.strip, text.lower().split(b"\n"))
            ):
                if len(key) >= 4 * min_chars or len(key.decode()) >= min_chars:
                    lines_by_key.setdefault(xxh3_128_digest(key), []).append(
                        line_number
                    )
            digests += lines_by_key
            line_numbers += lines_by_key.values()
            row_indices += [row_idx] * len(lines_by_key)
        key_halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T.copy()
        doc_columns = {
            name: chunk[name].to_numpy()[row_indices]
            for name in ("doc_id", "text_hash")
        }
        return {
            **dict(zip(_KEY_COLUMNS, key_halves)),
            **doc_columns,
            "line_numbers": line_numbers,
        }

    rows = (
        select_id_and_text(docs)
        .filter(col("doc_id").isNotNull())
        .withColumn("text_hash", xxhash64("text"))
    )
    return map_chunks(rows, hash_lines, _REFERENCES_SCHEMA)


def _as_counts(references: DataFrame) -> DataFrame:
    return references.select(
        *_KEY_COLUMNS, lit(1).alias("n_references"), col("doc_id").alias("owner")
    )


def _aggregate_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_KEY_COLUMNS).agg(
        F.sum("n_references").alias("n_references"), F.min("owner").alias("owner")
    )


def _is_duplicate() -> Column:
    return col("n_references") > 1


def _shard(n_shards: int) -> Column:
    return pmod("key_high", lit(n_shards))


def _build_filters(counts: DataFrame) -> DataFrame:
    def build_filter(shard: tuple, keys: pa.Table) -> pa.Table:
        return _filter_row(
            shard, CuckooFilter.holding(keys["key_low"].to_numpy()).to_bytes()
        )

    return (
        counts.filter(_is_duplicate())
        .select("shard", "key_low")
        .groupBy("shard")
        .applyInArrow(build_filter, _FILTERS_SCHEMA)
    )


def _update_filter(shard: tuple, stored: pa.Table, moves: pa.Table) -> pa.Table:
    """Apply the key inserts and deletes in `moves` to a shard's filter. `slots` is null if it is missing or full."""
    if not len(stored):
        return _filter_row(shard, None)
    cuckoo = CuckooFilter(stored["slots"][0].as_py())
    keys = moves["key_low"]
    cuckoo.delete(keys.filter(moves["was_repeated"]).to_numpy())
    inserted = cuckoo.insert(keys.filter(pc.invert(moves["was_repeated"])).to_numpy())
    return _filter_row(shard, cuckoo.to_bytes() if inserted else None)


def _probe_filter(probes: pa.Table, stored: pa.Table) -> pa.Table:
    references = probes.drop_columns(["shard", "lane"])
    if not len(stored):
        return references[:0]
    return references.filter(
        CuckooFilter(stored["slots"][0].as_py()).contains(probes["key_low"].to_numpy())
    )


def _filter_row(shard: tuple, slots: bytes | None) -> pa.Table:
    return pa.table({"shard": pa.array(shard), "slots": pa.array([slots], pa.binary())})
