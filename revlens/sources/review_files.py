"""Reading tab-separated review files.

Two dialects exist because review exports are dirty:

* ``quoted`` honours double quotes: a field that starts with a quote runs to
  the next undoubled quote, may span lines, and ``""`` inside stands for one
  quote. A quote that never closes leaves the rest of its file unread.
* ``raw`` treats every line as one record and quotes as ordinary text, so one
  bad line never affects another. Rejected lines are kept, with a reason, for
  a quarantine table.

In both dialects a record is kept only when it has exactly fifteen fields,
the rating and vote fields are empty or 32-bit integers and the date is empty
or a valid ``yyyy-MM-dd`` day. The checks read every field of the record, so
the set of kept records never depends on which columns a caller selects later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.schema import DATE_COLUMNS, INT_COLUMNS, REVIEW_COLUMNS, REVIEW_HEADER, REVIEW_SCHEMA

_INT_PATTERN = r"\A-?[0-9]+\z"
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

REASON_FIELD_COUNT = "field_count"
REASON_BAD_INTEGER = "bad_integer"
REASON_BAD_DATE = "bad_date"
REASON_MISSING_ID = "missing_id"


def _valid_int(field: Column) -> Column:
    return field.isNull() | (field.rlike(_INT_PATTERN) & field.try_cast("int").isNotNull())


def _valid_date(field: Column) -> Column:
    return field.isNull() | (
        field.rlike(_DATE_PATTERN) & F.try_to_date(field, "yyyy-MM-dd").isNotNull()
    )


def _empty_to_null(field: Column) -> Column:
    return F.when(field != F.lit(""), field)


def fields_reason(fields: dict[str, Column]) -> Column:
    """Why a record of string fields (empty already null) is invalid, or null when valid."""
    bad_int = F.lit(False)
    for name in INT_COLUMNS:
        bad_int = bad_int | ~_valid_int(fields[name])
    bad_date = F.lit(False)
    for name in DATE_COLUMNS:
        bad_date = bad_date | ~_valid_date(fields[name])
    return F.when(bad_int, F.lit(REASON_BAD_INTEGER)).when(bad_date, F.lit(REASON_BAD_DATE))


def typed_fields(fields: dict[str, Column]) -> list[Column]:
    """The fifteen review columns, typed, from validated string fields."""
    out = []
    for name in REVIEW_COLUMNS:
        f = fields[name]
        if name in INT_COLUMNS:
            f = f.try_cast("int")
        elif name in DATE_COLUMNS:
            f = F.try_to_date(f, "yyyy-MM-dd")
        out.append(f.alias(name))
    return out


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Adds columns that are computed once per row, even when later filters use them many times.

    The optimizer moves filters below projections and copies the projected
    expressions into them; a one-row generator is a boundary it does not move
    filters across, so a split line is split once, not once per check.
    """
    one = F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()])))
    return df.select(*df.columns, one)


def classify_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Adds ``kind`` (header, blank, record or rejected), ``reason`` and the split fields.

    One trailing carriage return is removed first; the cleaned line is ``text``.
    """
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    df = evaluate_once(lines, text=text)
    df = evaluate_once(df, _parts=F.split(F.col("text"), "\t", -1))
    fields = {name: _empty_to_null(F.get(F.col("_parts"), i)) for i, name in enumerate(REVIEW_COLUMNS)}
    reason = (
        F.when(F.size("_parts") != len(REVIEW_COLUMNS), F.lit(REASON_FIELD_COUNT))
        .otherwise(fields_reason(fields))
    )
    kind = (
        F.when(F.col("text") == F.lit(""), F.lit("blank"))
        .when(F.col("text") == F.lit(REVIEW_HEADER), F.lit("header"))
        .when(reason.isNull(), F.lit("record"))
        .otherwise(F.lit("rejected"))
    )
    return df.withColumn("reason", F.when(kind == F.lit("rejected"), reason)).withColumn("kind", kind)


def parse_review_lines(lines: DataFrame, keys: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Kept records of a line table: the key columns, then the fifteen typed review columns."""
    df = classify_lines(lines).where(F.col("kind") == F.lit("record"))
    fields = {name: _empty_to_null(F.get(F.col("_parts"), i)) for i, name in enumerate(REVIEW_COLUMNS)}
    return df.select(*[F.col(k) for k in keys], *typed_fields(fields))


def rejected_review_lines(lines: DataFrame, keys: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Lines that are neither records, headers nor blank: keys, the line without CR, reason."""
    df = classify_lines(lines).where(F.col("kind") == F.lit("rejected"))
    return df.select(*[F.col(k) for k in keys], F.col("text").alias("line"), "reason")


def sorted_review_lines(lines: DataFrame, require_id: bool = False) -> DataFrame:
    """Every record and rejected line once: keys, ``kept``, the typed columns of a record, ``line`` and ``reason`` of a rejected one.

    With ``require_id``, records without a review id are rejected too.
    """
    df = classify_lines(lines).where(F.col("kind").isin("record", "rejected"))
    fields = {name: _empty_to_null(F.get(F.col("_parts"), i)) for i, name in enumerate(REVIEW_COLUMNS)}
    nameless = (F.col("kind") == "record") & fields["review_id"].isNull() & F.lit(require_id)
    df = df.withColumn("kept", (F.col("kind") == "record") & ~nameless)
    reason = F.when(nameless, F.lit(REASON_MISSING_ID)).otherwise(F.col("reason"))
    typed = typed_fields({name: F.when(F.col("kept"), x) for name, x in fields.items()})
    return df.select("file_name", "line_no", "kept", *typed, F.when(~F.col("kept"), F.col("text")).alias("line"), reason.alias("reason"))


def _sorted_lines(spark: SparkSession, path: str) -> DataFrame:
    columns = f"file_name string, line_no long, {', '.join(f'{x.name} {x.dataType.simpleString()}' for x in REVIEW_SCHEMA)}, line string, reason string"
    return spark.read.schema(f"{columns}, kept boolean").parquet(path)


def kept_reviews(spark: SparkSession, path: str) -> DataFrame:
    """The records of a table that ``sorted_review_lines`` was written to, partitioned by ``kept``."""
    return _sorted_lines(spark, path).where("kept").select("file_name", "line_no", *REVIEW_COLUMNS)


def quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines of such a table."""
    return _sorted_lines(spark, path).where("not kept").select("file_name", "line_no", "line", "reason")


def read_review_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of text files as (file_name, line_no, line), line numbers 1-based per file.

    ``file_name`` is the file's full path, which stays unique across folders.

    Files are read in parallel splits. Each split's lines get positions from
    the row id within its task; a split's offset is the line count of the
    earlier splits of its file, from a small per-split summary.
    """
    raw = (
        spark.read.option("lineSep", "\n")
        .text(paths)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"),
        )
    )
    chunks = raw.groupBy("file_name", "block_start").agg(
        F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_id")
    )
    w = Window.partitionBy("file_name").orderBy("block_start")
    chunks = chunks.withColumn("offset", F.coalesce(F.sum("n").over(w) - F.col("n"), F.lit(0)))
    return raw.join(chunks, ["file_name", "block_start"]).select(
        "file_name",
        (F.col("offset") + F.col("row_id") - F.col("first_id") + F.lit(1)).cast("bigint").alias("line_no"),
        "line",
    )


# Quoted records over a line table.
#
# A field that starts with a double quote is quoted: it runs to the next quote
# that is not doubled (tabs and line breaks inside are content) and "" inside
# stands for one quote; text after the closing quote, up to the tab, is kept
# literally. Whether a line ends inside a quoted field depends on whether it
# starts inside one, so each line is summarised by its two exit states, and a
# prefix scan over chunks of lines carries the state through each file. Lines
# then group into records, and fields are split with an anchored pattern.

_CHUNK_LINES = 1 << 16
_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_CONTENT}"[^\t]*+|[^"\t][^\t]*+|)'
_OPEN_TAIL = rf'"{_CONTENT}\z'
# The line ends inside quotes when it starts outside them.
_OPEN_FROM_OUT = rf'^(?:{_FIELD}\t)*+{_OPEN_TAIL}'
# The line ends inside quotes when it starts inside them.
_OPEN_FROM_IN = rf'^(?:{_CONTENT}\z|{_CONTENT}"[^\t]*+\t(?:{_FIELD}\t)*+{_OPEN_TAIL})'
# One raw field, preceded by its tab (the record is given a leading tab).
_RAW_FIELD = rf'\G\t("{_CONTENT}(?:"[^\t]*+)?|[^"\t][^\t]*+|)'
_QUOTED_VALUE = rf'(?s)^"({_CONTENT})"?(.*)$'


def _xor(a: Column, b: Column) -> Column:
    return (a + b) % 2


def _entering_states(df: DataFrame, part: list[str], order: str, start: Column) -> DataFrame:
    """Adds ``s``, the quote state on entering each row, from the rows' exit maps ``e0`` and ``e1``.

    A row maps the entering state to its exit state: ``e0`` when entered
    outside quotes, ``e1`` when inside. The maps are identity, flip or a
    constant, so the state entering a row is the last constant before it,
    flipped once per flip since; with no constant, the partition's ``start``
    state flipped once per flip. Two running windows compute it, linear in the
    rows of each partition.
    """
    is_const = F.col("e0") == F.col("e1")
    is_flip = ((F.col("e0") == 1) & (F.col("e1") == 0)).cast("int")
    ordered = Window.partitionBy(*part).orderBy(order)
    upto = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("_flips", F.sum(is_flip).over(upto))
    last_const = F.last(F.when(is_const, F.struct(F.col("e0").alias("v"), F.col("_flips").alias("flips"))), True)
    df = df.withColumn("_const", last_const.over(upto))
    df = df.withColumn("_const_before", F.lag("_const").over(ordered)).withColumn("_flips_before", F.col("_flips") - is_flip)
    before = F.col("_const_before")
    s = F.when(before.isNotNull(), _xor(before["v"], (F.col("_flips_before") - before["flips"]) % 2)).otherwise(
        _xor(start, F.col("_flips_before") % 2)
    )
    return df.withColumn("s", s.cast("int")).drop("_flips", "_const", "_const_before", "_flips_before")


def _line_states(q: DataFrame, chunk_lines: int) -> DataFrame:
    """Adds each row's entering quote state ``s`` (0 outside, 1 inside) and exit state ``e``.

    ``q`` holds (file_name, line_no, e0, e1). Rows are scanned in chunks of
    ``chunk_lines`` line numbers: each chunk's own map of the state comes from
    its last row when entered outside and inside quotes, the chunks of a file
    are scanned the same way, and each chunk's entering state seeds its rows.
    """
    df = q.withColumn("chunk", F.floor(F.col("line_no") / chunk_lines).cast("bigint"))
    exit_state = F.when(F.col("s") == 0, F.col("e0")).otherwise(F.col("e1"))
    part = ["file_name", "chunk"]
    df = _entering_states(df, part, "line_no", F.lit(0))
    df = df.withColumn("s_out", F.col("s")).withColumn("x_out", exit_state).drop("s")
    df = _entering_states(df, part, "line_no", F.lit(1))
    df = df.withColumn("s_in", F.col("s")).withColumn("x_in", exit_state).drop("s")
    ends = df.groupBy(*part).agg(F.max_by(F.struct("x_out", "x_in"), F.col("line_no")).alias("x"))
    chunks = ends.select(*part, F.col("x.x_out").alias("e0"), F.col("x.x_in").alias("e1"))
    chunks = _entering_states(chunks, ["file_name"], "chunk", F.lit(0)).select(*part, F.col("s").alias("chunk_s"))
    df = df.join(chunks, part)
    df = df.withColumn("s", F.when(F.col("chunk_s") == 0, F.col("s_out")).otherwise(F.col("s_in")))
    return df.withColumn("e", exit_state)


def _records(clean: DataFrame, chunk_lines: int) -> DataFrame:
    """(file_name, record_start, record): the text of each complete record, lines joined by newlines.

    A line without a quote leaves the quote state as it found it, so only
    lines holding a quote are scanned. A record spanning lines starts at a
    quoted line entered outside quotes and ends at the first later quoted line
    that leaves them; its lines are listed from that range and joined back.
    Every other line is a record by itself. A record still open at the end of
    its file is never closed and is left out with the rest of that file.
    """
    q = clean.where(F.instr("text", '"') > 0).select(
        "file_name", "line_no",
        F.col("text").rlike(_OPEN_FROM_OUT).cast("int").alias("e0"),
        F.col("text").rlike(_OPEN_FROM_IN).cast("int").alias("e1"),
    )
    # Quoted lines are few; their states are checkpointed so that the steps
    # below read them instead of recomputing the scan.
    q = _line_states(q, chunk_lines).select("file_name", "line_no", "chunk", "s", "e").checkpoint()
    in_chunk = Window.partitionBy("file_name", "chunk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    q = q.withColumn("start_in_chunk", F.last(F.when(F.col("s") == 0, F.col("line_no")), True).over(in_chunk))
    marks = q.groupBy("file_name", "chunk").agg(F.max(F.when(F.col("s") == 0, F.col("line_no"))).alias("last_start"))
    before = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    marks = marks.select("file_name", "chunk", F.max("last_start").over(before).alias("carried_start"))
    q = q.join(marks, ["file_name", "chunk"]).withColumn("record_start", F.coalesce("start_in_chunk", "carried_start"))
    spans = q.groupBy("file_name", "record_start").agg(
        F.max("line_no").alias("end"), F.max_by("e", F.col("line_no")).alias("end_exit")
    ).checkpoint()
    span_lines = spans.where((F.col("end_exit") == 0) & (F.col("end") > F.col("record_start"))).select(
        "file_name", "record_start", F.explode(F.sequence("record_start", "end")).alias("line_no")
    )
    open_from = spans.where(F.col("end_exit") == 1).groupBy("file_name").agg(F.min("record_start").alias("open_from"))
    lines = clean.join(open_from, "file_name", "left").where(
        F.col("open_from").isNull() | (F.col("line_no") < F.col("open_from"))
    )
    single = lines.join(span_lines, ["file_name", "line_no"], "left_anti").select(
        "file_name", F.col("line_no").alias("record_start"), F.col("text").alias("record")
    )
    multi = clean.join(span_lines, ["file_name", "line_no"]).groupBy("file_name", "record_start").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("line_no", "text"))), lambda x: x["text"]), "\n"
        ).alias("record")
    )
    return single.unionByName(multi)


def _field_value(raw: Column) -> Column:
    quoted = F.concat(
        F.replace(F.regexp_extract(raw, _QUOTED_VALUE, 1), F.lit('""'), F.lit('"')),
        F.regexp_extract(raw, _QUOTED_VALUE, 2),
    )
    value = F.when(raw.startswith('"'), quoted).otherwise(raw)
    return _empty_to_null(value)


def parse_quoted_review_lines(lines: DataFrame, chunk_lines: int = _CHUNK_LINES) -> DataFrame:
    """Kept records of a line table read with quotes honoured, as the fifteen typed columns.

    Each file's first line is its header and blank lines are skipped. A record
    is kept when it has exactly fifteen fields with valid integers and date.
    ``chunk_lines`` sets how many consecutive lines one step of the quote-state
    scan covers. The small quote-state tables are checkpointed, so the session
    needs a checkpoint folder.
    """
    clean = lines.select("file_name", "line_no", F.regexp_replace("line", r"\r\z", "").alias("text"))
    first = clean.groupBy("file_name").agg(F.min("line_no").alias("first_line"))
    recs = _records(clean, chunk_lines).join(first, "file_name")
    recs = recs.where((F.col("record_start") != F.col("first_line")) & (F.col("record") != F.lit("")))
    raw = F.regexp_extract_all(F.concat(F.lit("\t"), F.col("record")), F.lit(_RAW_FIELD), 1)
    recs = evaluate_once(recs.select("record"), _fields=F.transform(raw, _field_value))
    fields = {name: F.get(F.col("_fields"), i) for i, name in enumerate(REVIEW_COLUMNS)}
    valid = (F.size("_fields") == len(REVIEW_COLUMNS)) & fields_reason(fields).isNull()
    return recs.where(valid).select(*typed_fields(fields))


def read_reviews(spark: SparkSession, paths: str | list[str], dialect: str = "quoted") -> DataFrame:
    """Reviews from tab-separated files with a header line, as the fifteen typed columns.

    ``quoted`` honours double quotes (records may span lines), ``raw`` reads
    one record per line. Both split files across tasks.
    """
    lines = read_review_lines(spark, paths)
    if dialect == "raw":
        return parse_review_lines(lines).drop("file_name", "line_no")
    if dialect == "quoted":
        return parse_quoted_review_lines(lines)
    raise ValueError(f"unknown dialect {dialect!r}: use 'quoted' or 'raw'")
