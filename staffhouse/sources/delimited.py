"""Delivered ';'-separated files read into the landing layout.

Each file is one delivery: its first line is the header, every further line
a data line, numbered 1, 2, ... in file order.  Lines of white space alone are
no lines.  A field may stand in double quotes and then hold ';', line breaks and
doubled quotes; one that is never closed goes on to the end of the file.  Values are
bound to columns by the file's own header names, so files may order their columns
freely; a column the header lacks is NULL.  Empty fields read as NULL, and fields that
do not fit the landing type (a letter in a numeric id) read as NULL too.  Text is kept
as delivered.

A line break inside quotes ends no line, and whether a place is inside quotes depends on
everything before it.  So files are cut at every line break, in blocks that many tasks
share.  Each piece tells where it leaves off when it begins outside quotes and when it
begins inside.  Put together over the pieces of a block, and then over the blocks of a
file, that tells every piece where it begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window, WindowSpec

from staffhouse.schema import LANDING_SCHEMAS, SPECS
from staffhouse.session import broadcast_if_small, materialize

_INSIDE = r'(?:[^"]++|"")*+'
_QUOTED = rf'"({_INSIDE})"([^;\r\n]*+)'
_FIELD = rf'(?:"{_INSIDE}"[^;\r\n]*+|[^;\r\n]*+)'
# A piece up to a line break, whose last field is opened and not closed again.
_WHOLE = rf'(?:"{_INSIDE}"[^;]*+|(?!")[^;]*+)'
_OPENS = rf'\A(?:{_WHOLE};)*+"{_INSIDE}\z'
_STAYS_OPEN = rf'\A{_INSIDE}(?:\z|"[^;]*+(?:;{_WHOLE})*+;"{_INSIDE}\z)'
_PIECE = r"[^\r\n]*+(?:\r\n|\r|\n|\z)"
_PIECES_IN_BLOCK = 10_000


def _state_before(order: WindowSpec, start: Column) -> Column:
    """Whether a row begins inside quotes, from ``opens`` and ``stays`` of the rows before it.

    ``opens`` and ``stays`` tell how a row ends when it begins outside and inside.  Where
    they are equal, what came earlier does not matter; from the last such row on, only
    rows that change the state each time count.
    """
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    changes = F.coalesce(F.sum((F.col("opens") & ~F.col("stays")).cast("long")).over(before), F.lit(0))
    settled = F.last(F.when(F.col("opens") == F.col("stays"), F.struct("opens", "_changes")), ignorenulls=True).over(before)
    since = F.when(settled.isNull(), changes).otherwise(changes - settled["_changes"])
    return F.coalesce(settled["opens"], start) != (since % 2 == 1)


def _with_changes(rows: DataFrame, order: WindowSpec) -> DataFrame:
    changing = (F.col("opens") & ~F.col("stays")).cast("long")
    return rows.withColumn("_changes", F.sum(changing).over(order.rowsBetween(Window.unboundedPreceding, 0)))


def _ends_inside(begins_inside: Column) -> Column:
    return F.when(begins_inside, F.col("stays")).otherwise(F.col("opens"))


def _logical_lines(pieces: DataFrame) -> DataFrame:
    """Rows (delivery_id, number, line) from pieces (delivery_id, block, place, piece) in file order.

    The header is line 0.
    """
    in_block = Window.partitionBy("delivery_id", "block").orderBy("place")
    in_file = Window.partitionBy("delivery_id").orderBy("block")
    flagged = pieces.withColumns({"opens": F.col("piece").rlike(_OPENS), "stays": F.col("piece").rlike(_STAYS_OPEN)})
    flagged = _with_changes(flagged, in_block)
    # How each piece ends, and whether it begins a line, for either start of its block.
    for start, suffix in ((False, "0"), (True, "1")):
        inside = _state_before(in_block, F.lit(start))
        heads = (~inside & F.col("piece").rlike(r"\S")).cast("long")
        flagged = flagged.withColumns({f"inside{suffix}": inside, f"head{suffix}": heads})
    flagged = materialize(flagged, "pieces")
    blocks = flagged.groupBy("delivery_id", "block").agg(
        F.max_by(_ends_inside(F.col("inside0")), "place").alias("opens"),
        F.max_by(_ends_inside(F.col("inside1")), "place").alias("stays"),
        F.sum("head0").alias("lines0"),
        F.sum("head1").alias("lines1"),
    )
    blocks = _with_changes(blocks, in_file).withColumn("from_inside", _state_before(in_file, F.lit(False)))
    ahead = F.sum(F.when(F.col("from_inside"), F.col("lines1")).otherwise(F.col("lines0")))
    ahead = F.coalesce(ahead.over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = blocks.select("delivery_id", "block", "from_inside", ahead.alias("ahead"))

    placed = flagged.join(starts, ["delivery_id", "block"]).withColumns(
        {name: F.when(F.col("from_inside"), F.col(f"{name}1")).otherwise(F.col(f"{name}0")) for name in ("inside", "head")}
    )
    number = F.col("ahead") + F.sum("head").over(in_block.rowsBetween(Window.unboundedPreceding, 0)) - 1
    placed = placed.withColumn("number", number).withColumn("goes_on", _ends_inside(F.col("inside")))
    placed = placed.where("inside or head = 1")
    alone = placed.where("not inside and not goes_on").select("delivery_id", "number", F.col("piece").alias("line"))
    parts = F.array_sort(F.collect_list(F.struct("block", "place", "piece")))
    joined = (
        placed.where("inside or goes_on")
        .groupBy("delivery_id", "number")
        .agg(F.array_join(parts["piece"], "").alias("line"))
    )
    return alone.union(joined)


def _fields(line: Column) -> Column:
    """The values of a line, quotes taken away."""
    # With a leading separator no field's match is empty, and none is passed over.
    led = F.concat(F.lit(";"), F.regexp_replace(line, r"(?:\r\n|\r|\n)\z", ""))

    def value(field: Column) -> Column:
        inside = F.replace(F.regexp_extract(field, _QUOTED, 1), F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), F.concat(inside, F.regexp_extract(field, _QUOTED, 2))).otherwise(field)

    return F.transform(F.regexp_extract_all(led, F.lit(f";({_FIELD})"), F.lit(1)), value)


def _parsed(files: DataFrame, pieces: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The deliveries of ``files`` with their headers, and their lines cut into fields."""
    lines = materialize(_logical_lines(pieces).select("delivery_id", "number", _fields(F.col("line")).alias("fields")), "lines")
    headers = lines.where("number = 0").select("delivery_id", F.col("fields").alias("names"))
    deliveries = files.join(headers, "delivery_id", "left").select(
        "delivery_id",
        "batch_file",
        "target",
        F.coalesce(F.array_join("names", ";"), F.lit("")).alias("header"),
        "received_at",
    )
    # One row per file meets the lines, which so stay where they are.
    named = materialize(headers.join(files.select("delivery_id", "target"), "delivery_id"), "headers")
    data = (
        lines.where("number > 0")
        .join(broadcast_if_small(named), "delivery_id")
        .select("delivery_id", "target", F.col("number").alias("line_no"), "names", "fields")
    )
    return deliveries, data


def parse_deliveries(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split whole files into a deliveries table and their data lines.

    ``files`` has delivery_id, batch_file, target, received_at and content.  Returns
    the deliveries with their header, and rows (delivery_id, target, line_no, names,
    fields).  A file with a header only is a delivery without lines.
    """
    content = F.regexp_replace("content", r"\A\x{FEFF}", "")
    cut = F.regexp_extract_all(content, F.lit(_PIECE), F.lit(0))
    pieces = files.select("delivery_id", F.posexplode(cut).alias("place", "piece")).select(
        "delivery_id", F.floor(F.col("place") / _PIECES_IN_BLOCK).alias("block"), F.col("place").cast("long").alias("place"), "piece"
    )
    return _parsed(files.drop("content"), pieces)


def landing_lines(lines: DataFrame, table_name: str) -> DataFrame:
    """Parsed lines in the landing layout of ``table_name``, with ``fault``.

    ``fault`` is 'fields' where a line has more or fewer fields than its header, 'value'
    where a text does not fit its column and reads as NULL, and NULL for sound lines.
    """
    spec = SPECS[table_name]
    fields = [f for f in LANDING_SCHEMAS[spec.landing].fields if f.name not in ("delivery_id", "line_no")]
    header_names = {h.lower(): h for h in spec.header}
    # Every text is picked from its line once; what follows reads it several times.
    picked = lines.select(
        *[
            F.get("fields", (F.array_position("names", F.lit(header_names[f.name])) - 1).cast("int")).alias(f"_{f.name}")
            for f in fields
        ],
        "delivery_id",
        "line_no",
        (F.size("fields") != F.size("names")).alias("_uneven"),
    )
    columns, misread = [], F.lit(False)
    for field in fields:
        text = F.col(f"_{field.name}")
        text = F.when(text != F.lit(""), text)
        value = text.try_cast(field.dataType)
        misread = misread | (text.isNotNull() & value.isNull())
        columns.append(value.alias(field.name))
    fault = F.when(F.col("_uneven"), F.lit("fields")).when(misread, F.lit("value"))
    return picked.select(*columns, "delivery_id", "line_no", fault.alias("fault"))


def read_delimited_deliveries(
    spark: SparkSession, paths: list[str] | str, table_name: str, first_delivery_id: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Read delivered files of ``table_name`` into (deliveries, landing lines).

    Files are numbered ``first_delivery_id``, ``first_delivery_id + 1``, ...
    in order of their path; ``received_at`` is the file's modification time.
    """
    texts = spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("batch_file"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.concat(F.regexp_replace("value", r"\A\x{FEFF}", ""), F.lit("\n")).alias("text"),
    )
    texts = materialize(texts, "delivered-files")
    # One short row per file is sorted here.
    number = F.lit(first_delivery_id - 1) + F.row_number().over(Window.orderBy("file_path"))
    files = texts.select("file_path", "batch_file", "received_at").distinct()
    files = materialize(
        files.withColumns({"delivery_id": number.cast("long"), "target": F.lit(table_name)}), "deliveries"
    )
    pieces = texts.join(files.select("file_path", "delivery_id"), "file_path").select(
        "delivery_id", "block", "row", F.posexplode(F.regexp_extract_all("text", F.lit(_PIECE), F.lit(0))).alias("part", "piece")
    )
    pieces = pieces.select("delivery_id", "block", F.struct("row", "part").alias("place"), "piece")
    deliveries, lines = _parsed(files, pieces)
    return deliveries, landing_lines(lines, table_name).drop("fault")
