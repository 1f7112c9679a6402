"""Exact duplicates by content sort.

Texts are range-partitioned by sampled splitters over their normalised
content and sorted, so that equal texts are neighbours; comparing neighbours in
full finds the groups. Ranges also follow length and id, so a group of any size
is spread over as many partitions as it fills. Groups that cross a border are
joined through the first and last group of each partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratewise.session import cut_lineage

BLANKS = r"[\x20\x09-\x0D]+"


def sorted_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of equal neighbours in one sorted partition: id, digest, text in; the rows' groups out."""
    part = TaskContext.get().partitionId()
    names = ["id", "text_sha256", "keep", "size", "lead", "edge", "part"]
    held: list[pa.Array] = []  # ids of the group that is still open
    digest, text, first = None, None, True

    def group(edge: bool) -> pa.RecordBatch:
        ids = pa.concat_arrays(held)
        n = len(ids)
        lead = np.arange(n) == 0
        return pa.RecordBatch.from_arrays(
            [ids, pa.repeat(digest, n), pa.repeat(ids[0], n), pa.repeat(n, n), pa.array(lead), pa.repeat(edge, n), pa.repeat(part, n)], names
        )

    for batch in batches:
        ids, digests, texts = (batch.column(i) for i in range(3))
        n = len(ids)
        if not n:
            continue
        new = np.ones(n, bool)
        new[0] = text is None or texts[0].as_py() != text
        if n > 1:
            new[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        starts = np.flatnonzero(new)
        before = starts[0] if len(starts) else n
        if before:
            held.append(ids[:before])
        if not len(starts):
            continue
        if held:
            yield group(first)
            first = False
        a, z = starts[:-1], starts[1:]
        if len(a):
            sizes = z - a
            head = pa.array(np.repeat(a, sizes))
            rows = slice(a[0], z[-1])
            yield pa.RecordBatch.from_arrays(
                [ids[rows], digests[rows], ids.take(head), pa.array(np.repeat(sizes, sizes)), pa.array(new[rows]), pa.array((head.to_numpy() == a[0]) & first), pa.repeat(part, int(sizes.sum()))],
                names,
            )
            first = False
        held = [ids[starts[-1] :]]
        digest, text = digests[n - 1], texts[n - 1].as_py()
    if held:
        yield group(True)


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which rows are copies of one another and which row of each group stays.

    Texts are equal when they are identical without blanks, tabs and line
    breaks. The row with the longest original text stays, of equally long ones
    that with the smallest id (a null id comes last). Null texts count as
    empty, and all empty texts form one group. Returns one row for each input
    row: the id column, ``keep_id``, ``group_size``, ``kept`` (true for one row
    of each group, also where ids or whole rows repeat) and ``text_sha256`` of
    the text without blanks.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    content = docs.select(F.col(id_col).alias("id"), F.regexp_replace(text, BLANKS, "").alias("body"), (-F.length(text)).alias("longest"))
    content = content.select("id", F.sha2("body", 256).alias("digest"), "body", F.substring("body", 1, 32).alias("head"), "longest")
    order = [F.col("head").asc(), F.col("digest").asc(), F.col("longest").asc(), F.col("id").asc_nulls_last()]
    schema = T.StructType(
        [
            T.StructField("id", docs.schema[id_col].dataType),
            T.StructField("text_sha256", T.StringType()),
            T.StructField("keep", docs.schema[id_col].dataType),
            T.StructField("size", T.LongType()),
            T.StructField("lead", T.BooleanType()),
            T.StructField("edge", T.BooleanType()),
            T.StructField("part", T.LongType()),
        ]
    )
    groups = cut_lineage(content.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "digest", "body").mapInArrow(sorted_groups, schema))
    # Two groups of each partition at most, so this side is small enough to broadcast.
    crossing = (
        groups.where("edge and lead")
        .groupBy("text_sha256")
        .agg(F.min_by("keep", "part").alias("keep_all"), F.sum("size").alias("size_all"), F.min("part").alias("part_all"))
    )
    return groups.join(F.broadcast(crossing), "text_sha256", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("part_all").isNull(), F.col("keep")).otherwise(F.col("keep_all")).alias("keep_id"),
        F.coalesce("size_all", "size").alias("group_size"),
        (F.col("lead") & (F.coalesce("part_all", "part") == F.col("part"))).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that ``mark_copies`` doesn't keep; of repeated rows, one stays."""
    found = mark_copies(docs, id_col, text_col).where("kept")
    body = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), BLANKS, "")
    kept = found.select(F.xxhash64(id_col, "text_sha256").alias("_row"))
    return docs.withColumn("_row", F.xxhash64(id_col, F.sha2(body, 256))).join(kept, "_row", "left_semi").dropDuplicates(["_row"]).drop("_row")
