"""Repair of vendor CSV files delivered whole (one row per file).

Each file's text is cut into records and fields with array expressions in
a single projection: no shuffle, and files are processed in parallel
across tasks.  A file is parsed in one task because quoted fields may
span lines, which is also how Spark's own multi-line CSV reader splits
work.

Parsing rules: comma separator; double-quote quoting with doubled quotes
inside; quoted fields may span lines; CRLF or LF line ends; a leading
byte-order mark is ignored.  Empty lines are skipped; a line of spaces is
a one-field record.  Records are numbered after skipping, header = 1.  In
feeds with a merge column, a record with k surplus fields has the merge
column and the next k fields rejoined with commas.  Records whose width
still differs from the header's are rejected, or stop the run in strict mode.

Parsing is the costly part, so callers that need several results parse once
(:func:`parsed_files`), write that, and derive the rest from it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.schemas import MERGE_COLUMNS

# One CSV field: a quoted value (doubled quotes inside) that ends at a comma or
# line end, or unquoted text up to the next comma or line end.
FIELD = r'(?:"(?:[^"]++|"")*+"(?=,|\r?\n|\z)|(?:[^,\r\n]|\r(?!\n))*+)'
# One record: fields joined by commas, ended by CRLF, LF or the end of text.
RECORD = rf"({FIELD}(?:,{FIELD})*+)(?:\r?\n|\z)"
# One field inside a record, read from ',' + record.
FIELD_IN_RECORD = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'
# A whole quoted field.
QUOTED = r'\A"(?:[^"]|"")*"\z'
# A leading byte-order mark.
BOM = r"\A\x{FEFF}"


def unquote(field: Column) -> Column:
    """Strip the surrounding quotes of a quoted field and undouble inner quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(field.rlike(QUOTED), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(record: Column) -> Column:
    """Array of unquoted field values of one raw record; empty fields are ''."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_IN_RECORD), 1)
    return F.transform(raw, unquote)


def merge_surplus(fields: Column, width: Column, merge_at: Column) -> Column:
    """Rejoin the merge column (1-based ``merge_at``) with the k surplus fields after it.

    Records that are not too wide, or feeds without a merge column
    (``merge_at`` 0 or NULL), are returned unchanged.
    """
    n = F.size(fields)
    k = n - width
    merged = F.concat(
        F.slice(fields, 1, merge_at - 1),
        F.array(F.array_join(F.slice(fields, merge_at, k + 1), ",")),
        F.slice(fields, merge_at + k + 1, n - merge_at - k + 1),
    )
    return F.when((k > 0) & (F.coalesce(merge_at, F.lit(0)) > 0), merged).otherwise(fields)


def parsed_files(feed_files: DataFrame, merge_columns: dict[str, str] | None = None, strict: bool = False) -> DataFrame:
    """Per file: its header and its data records, parsed and merged, as arrays.

    Columns: file_name, feed, received_at, header, records.  ``records`` is an
    array of structs (record_no, expected, actual, fields), header excluded, in
    record order, so a later explode only unpacks finished values.

    With ``strict``, reading a file that has a record of the wrong width fails,
    and the error names the first such record and both widths.
    """
    merge_columns = MERGE_COLUMNS if merge_columns is None else merge_columns
    text = F.regexp_replace("content", BOM, "")
    raw_records = F.filter(F.regexp_extract_all(text, F.lit(RECORD), 1), lambda r: r != "")
    with_fields = feed_files.select("file_name", "feed", "received_at", F.transform(raw_records, split_fields).alias("all"))
    merge_name = F.lit(None).cast("string")
    for feed, column in merge_columns.items():
        merge_name = F.when(F.col("feed") == feed, F.lit(column)).otherwise(merge_name)
    with_header = with_fields.select(
        "file_name", "feed", "received_at", F.get(F.col("all"), 0).alias("header"),
        F.slice(F.col("all"), 2, F.greatest(F.size("all") - 1, F.lit(0))).alias("data"),
        merge_name.alias("merge_name"))
    width = F.size("header")
    merge_at = F.coalesce(F.array_position("header", F.col("merge_name")), F.lit(0)).cast("int")

    def record(fields: Column, i: Column) -> Column:
        merged = merge_surplus(fields, width, merge_at)
        return F.struct((i + 2).cast("int").alias("record_no"), width.cast("int").alias("expected"),
                        F.size(merged).cast("int").alias("actual"), merged.alias("fields"))

    parsed = with_header.select("file_name", "feed", "received_at", "header", F.transform("data", record).alias("records"))
    if not strict:
        return parsed
    wrong = F.get(F.filter("records", lambda r: r["actual"] != r["expected"]), F.lit(0))
    problem = F.concat("file_name", F.lit(": record "), wrong["record_no"], F.lit(" has "), wrong["actual"],
                       F.lit(" fields, the header has "), wrong["expected"])
    return parsed.withColumn("records", F.when(wrong.isNotNull(), F.raise_error(problem)).otherwise(F.col("records")))


def _records(parsed: DataFrame) -> DataFrame:
    """One row per data record.

    ``explode_outer`` keeps the optimizer from inferring a ``size(records) > 0``
    filter, which it would push below the parse and so inline the whole-file
    parse once per record; files without data records are dropped afterwards.
    """
    exploded = parsed.withColumn("r", F.explode_outer("records")).where(F.col("r").isNotNull())
    return exploded.select("file_name", "feed", "received_at", "header", "r.*")


def kept_records(parsed: DataFrame) -> DataFrame:
    """Kept data records: file_name, record_no, fields (values unquoted, never trimmed)."""
    return _records(parsed).where(F.col("actual") == F.col("expected")).select("file_name", "record_no", "fields")


def rejected_records(parsed: DataFrame) -> DataFrame:
    """Data records whose width after merging is not the header's width."""
    return (_records(parsed).where(F.col("actual") != F.col("expected"))
            .select("file_name", "record_no", "expected", "actual"))


def typed_records(parsed: DataFrame, feed: str, columns: list[str]) -> DataFrame:
    """The kept records of one feed as rows, values found by the names in each file's own header.

    Returns ``columns``, with empty fields and columns that a file lacks as
    NULL, then ``file_name``, ``received_at`` and ``record_no``.
    """
    kept = _records(parsed.where(F.col("feed") == feed)).where(F.col("actual") == F.col("expected"))

    def value(column: str) -> Column:
        place = F.array_position("header", F.lit(column)).cast("int") - 1
        return F.nullif(F.when(place >= 0, F.get("fields", place)), F.lit("")).alias(column)

    return kept.select(*map(value, columns), "file_name", "received_at", "record_no")


def feed_file_repair(feed_files: DataFrame) -> DataFrame:
    """The records of vendor files that are kept (see :func:`kept_records`)."""
    return kept_records(parsed_files(feed_files))


def feed_file_rejects(feed_files: DataFrame) -> DataFrame:
    """The records of vendor files that are rejected (see :func:`rejected_records`)."""
    return rejected_records(parsed_files(feed_files))


def feed_ingest_counts(feed_files: DataFrame) -> DataFrame:
    """Records kept and rejected per vendor file (see :func:`ingest_counts`)."""
    return ingest_counts(parsed_files(feed_files))


def ingest_counts(parsed: DataFrame) -> DataFrame:
    """Per file: data records, records kept and records rejected, straight from the arrays."""
    kept = F.size(F.filter("records", lambda r: r.getField("actual") == r.getField("expected")))
    return parsed.select(
        "file_name", "feed",
        F.size("records").cast("bigint").alias("records"),
        kept.cast("bigint").alias("kept"),
        (F.size("records") - kept).cast("bigint").alias("rejected"))


@dataclass(frozen=True)
class IngestResult:
    """Where one ingest run wrote its output, and the parsed files that it came from."""

    parsed: DataFrame
    normalized_dir: str
    rejects_dir: str
    counts_dir: str


def csv_line(fields: Column) -> Column:
    """One CSV line; a value is quoted only when it holds a comma, a quote or a line break."""

    def value(field: Column) -> Column:
        quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
        return F.when(field.rlike('[,"\r\n]'), quoted).otherwise(field)

    return F.array_join(F.transform(fields, value), ",")


def write_normalized(feed_files: DataFrame, out_dir: str) -> IngestResult:
    """Write one normalized CSV per input file, the quarantine and the counts.

    The files are parsed once; all output comes from the parsed records.

    CSVs are UTF-8 with the file's own header, LF line ends and a final
    newline; values are never trimmed.  A file without kept records gets a CSV
    with its header alone.  Each name has its own folder
    ``<out_dir>/normalized/feed=<feed>/file_name=<name>/``, with one CSV for
    each time that it was delivered.  Spark names these part files ``.txt``.
    """
    parsed_files(feed_files).write.mode("errorifexists").parquet(f"{out_dir}/parsed")
    parsed = feed_files.sparkSession.read.parquet(f"{out_dir}/parsed")
    kept = F.filter("records", lambda r: r.getField("actual") == r.getField("expected"))
    lines = F.concat(F.array(csv_line(F.coalesce("header", F.array().cast("array<string>")))),
                     F.transform(kept, lambda r: csv_line(r.getField("fields"))))
    (parsed.select("feed", "file_name", F.array_join(lines, "\n").alias("value"))
     .write.mode("errorifexists").partitionBy("feed", "file_name").option("maxRecordsPerFile", 1)
     .text(f"{out_dir}/normalized"))
    rejects_dir = f"{out_dir}/rejects"
    rejected_records(parsed).write.mode("errorifexists").parquet(rejects_dir)
    counts_dir = f"{out_dir}/counts"
    ingest_counts(parsed).write.mode("errorifexists").parquet(counts_dir)
    return IngestResult(parsed, f"{out_dir}/normalized", rejects_dir, counts_dir)
