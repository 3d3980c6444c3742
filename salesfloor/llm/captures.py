"""Group the WARC request, response and metadata records of each fetch into one nested row.

The records of a fetch reference each other through ``WARC-Concurrent-To`` and may be in different
files. Links are resolved using ids only; the full records are shuffled once, by capture.
"""

from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesfloor.llm.warc import read_records, write_records
from salesfloor.operators.grouping import aggregate
from salesfloor.operators.joins import join_lookup
from salesfloor.workspace import materialize_as_table

MIN_REVISIT_BYTES = 100
RECORDS_PER_ROW = 10_000

_IS_PRIMARY_RECORD = (
    "coalesce(record_type IN ('response', 'revisit', 'resource'), false)"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:blank"
_UNUSED_PAGE_COLUMNS = ("other_fields", "http_head")


def assemble_captures(
    records: DataFrame, records_per_row: int = RECORDS_PER_ROW
) -> DataFrame:
    """Group WARC records into one row per capture.

    The output columns are ``capture_id``, ``part``, ``response``, ``requests``, ``metadata`` and ``others``.

    A capture is a primary record (response, revisit or resource) plus all records transitively linked
    to it in either direction. A record reachable from several primary records is assigned to the
    nearest, with ties broken by smallest id. Orphan records have a null ``response`` and are grouped by
    the smallest id they reference, or else by their own id, so none are lost. Duplicates count once.

    A capture is split across rows, numbered by ``part``, only if more than ``records_per_row`` records
    link to it; the response is always in part 0. Empty input returns an empty DataFrame.
    """
    content_id = F.concat(
        F.lit("<urn:sha256:"), F.sha2(F.to_json(F.struct("*")), 256), F.lit(">")
    )
    records = materialize_as_table(
        records.withColumn("record_id", F.coalesce("record_id", content_id))
    )
    default_id = f"if({_IS_PRIMARY_RECORD}, record_id, coalesce(array_min(concurrent_to), record_id))"
    keyed = records.selectExpr(
        "struct(*) AS record",
        "*",
        f"{_IS_PRIMARY_RECORD} AS answers",
        f"{default_id} AS named_id",
    )

    assigned = join_lookup(
        keyed, _resolve_indirect_capture_ids(keyed), ["record_id"]
    ).selectExpr("coalesce(found_id, named_id) AS capture_id", "record", "answers")
    part_counts = aggregate(
        assigned.filter("NOT answers"),
        ["capture_id"],
        parts=f"ceil(count(1) / {records_per_row})",
    )
    salted = join_lookup(
        assigned, materialize_as_table(part_counts.filter("parts > 1")), ["capture_id"]
    ).withColumn(
        "part",
        F.expr("if(answers, 0, pmod(xxhash64(record.record_id), coalesce(parts, 1)))"),
    )
    grouped = aggregate(
        salted, ["capture_id", "part"], members="sort_array(collect_set(record))"
    )
    response_expr = "get(filter(members, r -> r.record_type IN ('response', 'revisit', 'resource')), 0)"
    return grouped.withColumn("response", F.expr(response_expr)).selectExpr(
        "capture_id",
        "part",
        "response",
        "filter(members, r -> r.record_type = 'request') AS requests",
        "filter(members, r -> r.record_type = 'metadata') AS metadata",
        "filter(members, r -> (r.record_type IN ('request', 'metadata') OR r = response) IS NOT TRUE) AS others",
    )


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write WARC request, response and metadata records for each row of ``page_id``, ``url`` and ``html``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id (nulls
    last) is stored in full, and the others get a revisit record that references it. A null ``html`` is
    treated as empty and a null ``url`` as ``about:blank``. Spaces, tabs and line breaks in URLs are
    percent-encoded. Duplicate rows produce duplicate records. Other columns are ignored, and empty
    input writes no records.
    """
    warc_date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    url = F.coalesce(F.nullif("url", F.lit("")), F.lit(_PLACEHOLDER_URL))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    fetches = (
        pages.select(
            "page_id",
            url.alias("url"),
            F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
        )
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn(
            "fetch", F.concat_ws(" ", F.lit(warc_date), "digest", "url", "page_id")
        )
    )
    originals = aggregate(
        fetches.filter(f"octet_length(payload) >= {min_revisit_bytes}").drop(
            "payload", "fetch"
        ),
        ["digest"],
        original="min(struct(page_id IS NULL AS unnamed, page_id, url))",
        n_pages="count(1)",
    )
    duplicated = materialize_as_table(originals.filter("n_pages > 1").drop("n_pages"))
    records = join_lookup(fetches, duplicated, ["digest"]).select(
        F.explode(_build_fetch_records(warc_date)).alias("record")
    )
    write_records(records, output_dir)


def read_pages(
    spark: SparkSession, input_dir: str, with_html: bool = True
) -> DataFrame:
    """Read pages written by :func:`archive_pages`, one row per capture, with revisits resolved.

    The output columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` (the original page's id,
    for a revisit), ``payload_bytes``, ``payload_digest`` and ``html``. The last three describe the full
    payload and are null if the original page is not in ``input_dir``. If ``with_html`` is false, page
    payloads are dropped during the scan.
    """
    records = read_records(
        spark,
        input_dir,
        None if with_html else ["metadata"],
        without=_UNUSED_PAGE_COLUMNS,
    )
    captures = assemble_captures(records)
    metadata_text = (
        "array_join(transform(metadata, record -> string(record.payload)), '')"
    )
    pages = materialize_as_table(
        captures.filter("response IS NOT NULL").selectExpr(
            "capture_id",
            f"try_cast(regexp_extract({metadata_text}, '(?m)^page-id: (-?[0-9]+)') AS long) AS page_id",
            "response.target_uri AS url",
            "response.record_type",
            "response.refers_to AS original_id",
            "response.payload_bytes",
            "response.payload_digest",
            "string(response.payload) AS html",
        )
    )
    page_cols = ["page_id", "url", "record_type"]
    payload_cols = ["payload_bytes", "payload_digest", "html"]
    stored_pages = pages.filter("record_type <> 'revisit'")
    revisits = materialize_as_table(
        pages.filter("record_type = 'revisit'").select(*page_cols, "original_id")
    )
    originals = stored_pages.selectExpr(
        "capture_id AS original_id", "page_id AS refers_to", *payload_cols
    )
    referenced = originals.join(
        revisits.select("original_id").distinct(), "original_id", "left_semi"
    )
    resolved = join_lookup(revisits, referenced, ["original_id"]).drop("original_id")
    return resolved.unionByName(
        stored_pages.select(*page_cols, *payload_cols), allowMissingColumns=True
    )


def _resolve_indirect_capture_ids(records: DataFrame) -> DataFrame:
    """Return the capture id (``found_id``) of records whose direct references do not determine it.

    Runs a breadth-first search from the primary records. Records whose only reference is to a primary
    record need no search, so for most archives there is nothing to resolve.
    """
    primary = records.filter("answers").selectExpr(
        "record_id AS named_id", "true AS settled"
    )
    secondary = records.filter("NOT answers").select(
        "record_id", "named_id", "concurrent_to"
    )
    ambiguous = join_lookup(secondary, primary.distinct(), ["named_id"]).filter(
        "settled IS NULL OR size(concurrent_to) > 1"
    )
    pending = ambiguous_ids = materialize_as_table(
        ambiguous.select("record_id").distinct()
    )
    results = [pending.selectExpr("record_id", "record_id AS found_id").limit(0)]

    edges = records.selectExpr("record_id", "explode(concurrent_to) AS neighbour")
    edges = edges.union(edges.select("neighbour", "record_id"))
    direct = join_lookup(
        secondary, ambiguous_ids, ["record_id"], "left_anti"
    ).selectExpr("record_id", "named_id AS found_id")
    frontier = records.filter("answers").selectExpr(
        "record_id", "record_id AS found_id"
    )
    while not pending.isEmpty():
        labels = frontier.withColumnRenamed("record_id", "neighbour").distinct()
        candidates = join_lookup(
            join_lookup(edges, pending, ["record_id"], "left_semi"),
            labels,
            ["neighbour"],
            "inner",
        )
        reached = materialize_as_table(
            aggregate(candidates, ["record_id"], found_id="min(found_id)")
        )
        frontier = reached.union(direct) if len(results) == 1 else reached
        if frontier.isEmpty():
            break
        results.append(reached)
        pending = materialize_as_table(pending.join(reached, "record_id", "left_anti"))
    return reduce(lambda acc, df: acc.union(df), results)


def _build_fetch_records(warc_date: str) -> Column:
    """Build a fetch's request, response and metadata records; the other two reference the response."""
    original_fetch_key = F.concat_ws(
        " ", F.lit(warc_date), "digest", "original.url", "original.page_id"
    )
    is_revisit = F.col("original").isNotNull() & (original_fetch_key != F.col("fetch"))
    response_id = _build_record_id(F.col("fetch"), "response")
    common_fields = {"WARC-Date": F.lit(warc_date), "WARC-Target-URI": F.col("url")}

    def build_concurrent_record(
        record_type: str, content_type: str, block: Column
    ) -> Column:
        fields = {
            "WARC-Type": F.lit(record_type),
            "WARC-Record-ID": _build_record_id(F.col("fetch"), record_type),
            **common_fields,
        }
        return _record(
            {
                **fields,
                "WARC-Concurrent-To": response_id,
                "Content-Type": F.lit(content_type),
            },
            block,
        )

    host = F.regexp_extract("url", "^[^/?#]*//(?:[^/?#]*@)?([^/?#]*)", 1)
    path = F.regexp_extract("url", "^[^/?#]*//[^/?#]*/?([^#]*)", 1)
    request = F.concat(
        F.lit("GET /"), path, F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n")
    )
    header_prefix = F.lit(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    http_header = F.concat(
        header_prefix, F.octet_length("payload"), F.lit("\r\n\r\n")
    ).cast("binary")
    response_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": response_id,
        **common_fields,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _build_record_id(original_fetch_key, "response")
        ),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Content-Type": F.lit("application/http; msgtype=response"),
    }
    return F.array(
        build_concurrent_record(
            "request", "application/http; msgtype=request", request
        ),
        _record(
            response_fields,
            F.when(is_revisit, http_header).otherwise(F.concat(http_header, "payload")),
        ),
        build_concurrent_record(
            "metadata",
            "application/warc-fields",
            F.concat_ws("", F.lit("page-id: "), "page_id", F.lit("\r\n")),
        ),
    )


def _record(fields: dict[str, Column], block: Column) -> Column:
    """Serialize a WARC record to bytes, omitting null header fields."""
    block = block.cast("binary")
    header_fields = {**fields, "Content-Length": F.octet_length(block)}
    header_lines = (
        F.concat(F.lit(f"{name}: "), value) for name, value in header_fields.items()
    )
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines, F.lit("\r\n"))
    return F.concat(header.cast("binary"), block, F.lit(b"\r\n\r\n"))


def _build_record_id(fetch_key: Column, record_type: str) -> Column:
    """Build a deterministic name-based UUID (version 8), so a retried task writes the same ids."""
    digest = F.sha2(F.concat(fetch_key, F.lit(f" {record_type}")), 256)
    return F.regexp_replace(
        digest, "^(.{8})(.{4})(.{3})(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
