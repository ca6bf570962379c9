"""Logged datastore API fetches -> raw readings.

Each logged fetch holds one page of ``result.records``.  Usable fetches have HTTP
status 200 and a JSON body with ``success: true``; repeated fetches of one offset hold
the same records.  Paging starts at offset 0 and a page at offset ``o`` with ``n``
records leads to offset ``o + n``; the scan ends at the first empty page, so only the
pages on that offset chain are read.

The chain is followed on page metadata only (one small row per page) by pointer
doubling: after round ``k`` the reached set holds the first ``2^(k+1)`` pages, so a
resource of ``P`` pages needs ``log2(P)`` rounds of small joins.  When every page
but those at offset 0 is led to by another (the usual case), all are on the chain and a single join
is enough.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from continuum.config import RAW_FIELDS
from continuum.session import checkpoint_root, store

RECORD_SCHEMA = T.StructType(
    [T.StructField("_id", T.LongType())] + [T.StructField(name, T.StringType()) for name in RAW_FIELDS]
)
BODY_SCHEMA = T.StructType([
    T.StructField("success", T.BooleanType()),
    T.StructField("result", T.StructType([T.StructField("records", T.ArrayType(RECORD_SCHEMA))])),
])


# A bare JSON number after one of the eight keys.
_BARE_NUMBER = f'("(?:{"|".join(RAW_FIELDS)})"\\s*:\\s*)(-?[0-9][0-9.eE+-]*)'


def usable_pages(pages: DataFrame) -> DataFrame:
    """Fetches with status 200 and a JSON body reporting success, with their parsed records."""
    parsed = pages.where((F.col("status_code") == 200) & F.col("body").isNotNull()).select(
        "fetch_id", "resource_id", "request_offset",
        # Numbers are quoted first: read as text, they keep their digits as written.
        F.from_json(F.regexp_replace("body", _BARE_NUMBER, '$1"$2"'), BODY_SCHEMA, {"mode": "PERMISSIVE"}).alias("doc"),
    )
    # Exploding null leaves out the other fetches; a filter would parse every body a second time.
    return parsed.select(
        "fetch_id", "resource_id", "request_offset",
        F.explode(F.when(F.col("doc.success"), F.array("doc.result.records"))).alias("records"),
    )


def _not_led_to(index: DataFrame) -> DataFrame:
    """Pages beyond offset 0 to which no page with records leads.

    Each link goes to a higher offset, so without such pages every page is reached from offset 0.
    """
    links = index.where(F.col("n_records") > 0).select(
        F.col("resource_id").alias("of"), (F.col("request_offset") + F.col("n_records")).alias("next_offset"))
    return index.where(~F.col("request_offset").eqNullSafe(0)).join(
        links, F.col("resource_id").eqNullSafe(F.col("of")) & (F.col("request_offset") == F.col("next_offset")), "left_anti")


def chain_pages(index: DataFrame) -> DataFrame:
    """The pages reachable from offset 0 of each resource by following offset + record count."""
    if _not_led_to(index).limit(1).count() == 0:
        return index
    checkpoint_root(index.sparkSession)
    nodes = index.select(
        "resource_id", "request_offset",
        F.when(F.col("n_records") > 0, F.col("request_offset") + F.col("n_records")).alias("next_offset"),
    )
    jump = nodes.where(F.col("next_offset").isNotNull()).select(
        "resource_id", F.col("request_offset").alias("src"), F.col("next_offset").alias("dst")
    )
    # A jump is only usable when its target page exists.
    jump = jump.join(nodes.select("resource_id", F.col("request_offset").alias("dst")), ["resource_id", "dst"], "left_semi")
    reached = nodes.where(F.col("request_offset") == 0).select("resource_id", "request_offset").checkpoint()
    size = reached.count()
    while True:
        step = reached.join(jump.withColumnRenamed("src", "request_offset"), ["resource_id", "request_offset"]) \
            .select("resource_id", F.col("dst").alias("request_offset"))
        grown = reached.unionByName(step).distinct().checkpoint()
        new_size = grown.count()
        if new_size == size:
            break
        reached, size = grown, new_size
        a, b = jump.alias("a"), jump.alias("b")
        jump = a.join(b, (F.col("a.resource_id") == F.col("b.resource_id")) & (F.col("a.dst") == F.col("b.src"))) \
            .select(F.col("a.resource_id").alias("resource_id"), F.col("a.src").alias("src"), F.col("b.dst").alias("dst")) \
            .checkpoint()
    return index.join(reached, ["resource_id", "request_offset"], "left_semi")


def _check_read_to_end(pages: DataFrame, reached: DataFrame) -> None:
    """Fail unless every resource was read up to its empty last page."""
    ended = reached.where(F.col("n_records") == 0).select("resource_id")
    cut_off = [r[0] for r in pages.select("resource_id").distinct().join(ended, "resource_id", "left_anti").limit(10).collect()]
    if cut_off:
        raise ValueError(f"pages are missing before the end of: {', '.join(map(str, cut_off))}")


def flatten_api_records(pages: DataFrame, follow: str = "to_end") -> DataFrame:
    """Raw readings of the scanned pages: resource_id, request_offset, position, record_id and the eight raw fields.

    ``follow`` says which pages count: ``to_end`` follows each resource's offsets and fails if a
    page is missing before the empty last one; ``so_far`` takes the pages reached, for logs that
    still grow; ``none`` takes every usable page.

    Page bodies are parsed once: their records (one row with a null position for an empty page)
    are stored, and both the page index and the output read them.
    """
    exploded = store(usable_pages(pages).select(
        "fetch_id", "resource_id", "request_offset", F.posexplode_outer("records").alias("position", "rec")
    ).select(
        "fetch_id", "resource_id", "request_offset", F.col("position").cast("int").alias("position"),
        F.col("rec._id").alias("record_id"), *[F.col(f"rec.{name}").alias(name) for name in RAW_FIELDS],
    ), "api-records")
    index = exploded.groupBy("resource_id", "request_offset", "fetch_id") \
        .agg(F.count("position").alias("n_records")) \
        .groupBy("resource_id", "request_offset") \
        .agg(F.min("fetch_id").alias("fetch_id"), F.max("n_records").alias("n_records"))
    reached = index if follow == "none" else chain_pages(index)
    if follow == "to_end":
        _check_read_to_end(pages, reached)
    chosen = reached.select("fetch_id")
    records = exploded.where(F.col("position").isNotNull()).join(chosen, "fetch_id", "left_semi")
    return records.select("resource_id", "request_offset", "position", "record_id", *RAW_FIELDS)
