"""Word counts and archiving over a stream of received lines.

A feed row is ``seq BIGINT, arrived_at TIMESTAMP, value STRING``. A *batch*
is a 10-second tumbling window of ``arrived_at`` (aligned to the epoch), so
batch membership is decided by when a line arrived, not by when Spark
happened to process it: results are reproducible from a replayable source.
Lines are tokenised exactly as in the batch analyses (no carriage-return
stripping: a feed line has no line end).

Per-window counts are written per micro-batch into their own ``batch_id``
partitions, below the hour that they belong to, with dynamic partition overwrite. A micro-batch replayed after a
failure or restart replaces its own earlier output, so output is exactly
once. A window whose lines straddle micro-batches (late lines) simply has
several partial rows; readers add them up. Nothing is dropped for lateness
and no state grows with the number of windows. An optional watermark mode
instead keeps windows in state and writes each once, complete.

Sources: Parquet (or any file format) feed files, plain text files stamped
with their arrival, or a socket. Besides word counts the module keeps
running totals, appends an exactly-once archive, and measures how late
out-of-order lines arrive (``feed_lateness``, a batch analysis of a received
feed) to size a watermark.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberline.functions.text import tokens
from emberline.operators.ranking import top_k_per_group
from emberline.operators.relational import bounded_broadcast, stored
from emberline.operators.running import running_before
from emberline.sources.tables import read_written

FEED_SCHEMA = "seq BIGINT, arrived_at TIMESTAMP, value STRING"
BATCH = "10 seconds"
# Windows that are compared to find words on the rise.
TREND = "10 minutes"
# The silence that separates two bursts of lines.
SILENCE = "30 seconds"

_COUNTS = "batch_start timestamp, word string, count bigint, hour bigint, batch_id bigint"
_TOP_WORDS = "batch_start timestamp, rank int, word string, count bigint, hour bigint, batch_id bigint"
_TOTALS = "word string, count bigint, batch_id bigint"
_NEW_WORDS = "word string, first_seen timestamp, count bigint, batch_id bigint"
_STRETCHES = "first timestamp, last timestamp, lines bigint, batch_id bigint"


def line_stream(spark: SparkSession, path: str, file_format: str = "parquet",
                schema: str = FEED_SCHEMA, max_files_per_trigger: int | None = None,
                options: dict[str, str] | None = None) -> DataFrame:
    """A streaming DataFrame of feed rows from files arriving under ``path``.

    A file source is replayable, so a restarted query resumes from its
    checkpoint without losing or repeating input. ``max_files_per_trigger``
    bounds the work of one micro-batch.
    """
    reader = spark.readStream.format(file_format).schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path)


def text_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed rows from plain text files landing under ``path``: one row per
    line (split at line feeds only), stamped with its file's modification
    time as ``arrived_at``. The stamp is fixed once a file has landed, so a
    replay after a restart cuts the same windows."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(
        F.lit(None).cast("bigint").alias("seq"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        "value")


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read from a TCP text socket, stamped with their arrival time.

    A socket is neither replayable nor parallel: lines received while the
    query is down are lost, and one task reads them all. Prefer a file or
    message-bus source; this exists for feeds only offered as a socket.
    """
    raw = spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
    return raw.select(F.lit(None).cast("bigint").alias("seq"),
                      F.current_timestamp().alias("arrived_at"), "value")


def window_word_counts(lines: DataFrame, width: str = BATCH) -> DataFrame:
    """``batch_start, word, count`` for the lines of ``lines`` (static or a
    micro-batch): counts per arrival window, nothing carried over."""
    return (lines
            .select(F.window("arrived_at", width).start.alias("batch_start"),
                    F.explode(tokens("value")).alias("word"))
            .groupBy("batch_start", "word")
            .agg(F.count(F.lit(1)).alias("count")))


def top_words_per_window(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each window, ties by word in byte
    order: ``batch_start, rank, word, count``."""
    ranked = top_k_per_group(counts, ["batch_start"], [F.desc("count"), F.asc("word")], k,
                             bucket_by=["word"])
    return ranked.select("batch_start", F.col("rank").cast("int").alias("rank"), "word", "count")


def rising_words(counts: DataFrame, width: str = TREND, k: int = 10) -> DataFrame:
    """The ``k`` words of each window whose count rose most over the window before:
    ``window_start, rank, word, count, rise``. Ties by word in byte order; words
    that didn't rise are left out. ``counts`` is as from ``window_word_counts``
    with the same ``width``."""
    before = counts.select((F.col("batch_start") + F.expr(f"INTERVAL {width}")).alias("batch_start"), "word",
                           F.col("count").alias("before"))
    risen = (counts.join(before, ["batch_start", "word"], "left")
             .withColumn("rise", F.col("count") - F.coalesce("before", F.lit(0))).filter("rise > 0"))
    return (top_k_per_group(risen, ["batch_start"], [F.desc("rise"), F.asc("word")], k, bucket_by=["word"])
            .select(F.col("batch_start").alias("window_start"), F.col("rank").cast("int").alias("rank"), "word", "count", "rise"))


def stream_words(lines: DataFrame) -> DataFrame:
    """One row per word of every received line: ``seq, arrived_at, pos, word``
    (stateless, so it runs on a stream or a table alike)."""
    return (lines.select("seq", "arrived_at", F.posexplode(tokens("value")).alias("p", "word"))
            .select("seq", "arrived_at", (F.col("p") + 1).cast("int").alias("pos"), "word"))


def start_table_append(stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                       partition_by: list[str] | None = None,
                       files_per_batch: int | None = None) -> StreamingQuery:
    """Append a stream's rows to a Parquet table; the file sink's commit log
    makes each micro-batch land exactly once. ``files_per_batch`` caps the
    tasks, and so the files, that write one micro-batch."""
    if files_per_batch:
        stream = stream.coalesce(files_per_batch)
    writer = stream.writeStream.format("parquet").outputMode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return (writer.option("path", output).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": BATCH})).start())


def feed_lateness(lines: DataFrame, width: str = BATCH, block_size: int = 1_000_000) -> DataFrame:
    """Per arrival window of a received feed: ``lines``, ``late_lines`` (lines
    that arrived earlier than some line with a smaller ``seq``, i.e. out of
    order) and ``max_lateness_seconds`` (DOUBLE, microsecond-exact: how far
    the latest of those earlier arrivals was ahead). A guide for sizing a
    watermark.

    The running maximum of ``arrived_at`` in ``seq`` order is computed in
    two levels so no task sees more than one block: maxima per block of
    ``block_size`` consecutive sequence numbers, a prefix over those (one
    row per block), and a running maximum inside each block.
    """
    # Rows equal in seq and arrival are copies and share their late flag:
    # collapse them (with a count) so a large group of copies cannot swell
    # one block.
    blocked = (lines.groupBy("seq", "arrived_at").agg(F.count(F.lit(1)).alias("copies"))
               .withColumn("block", F.floor(F.col("seq") / block_size)))
    per_block = blocked.groupBy("block").agg(F.max("arrived_at").alias("block_max"))
    earlier = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before_block = per_block.select("block", F.max("block_max").over(earlier).alias("before_block"))
    in_block = Window.partitionBy("block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    prior = (blocked.withColumn("in_block", F.max("arrived_at").over(in_block))
             .join(bounded_broadcast(before_block), "block")
             .withColumn("prior", F.greatest("in_block", "before_block")))
    late = F.col("arrived_at") < F.col("prior")
    lateness = (F.unix_micros("prior") - F.unix_micros("arrived_at")) / F.lit(1_000_000.0)
    return (prior.groupBy(F.window("arrived_at", width).start.alias("batch_start"))
            .agg(F.sum("copies").alias("lines"),
                 F.coalesce(F.sum(F.when(late, F.col("copies"))), F.lit(0)).cast("bigint").alias("late_lines"),
                 F.max(F.when(late, lateness)).alias("max_lateness_seconds")))


def _hour(time: str) -> Column:
    """Whole hours since 1970, the partition of a window that starts then."""
    return F.floor(F.unix_timestamp(time) / 3600).cast("bigint")


def _replace_partition(df: DataFrame, path: str, batch_id: int, files: int | None = None, by: Sequence[str] = ()) -> None:
    # Dynamic overwrite replaces only the batch_id=<n> partitions present in
    # ``df``: output this same query wrote for micro-batch n before a
    # restart replayed it. Other partitions and other data are untouched.
    if files:
        df = df.coalesce(files)
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by, "batch_id")
     .parquet(path))


def _start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
           trigger: dict, output_mode: str = "append", name: str | None = None) -> StreamingQuery:
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_window_word_counts(stream: DataFrame, output: str, checkpoint: str,
                             trigger: dict | None = None, top_output: str | None = None,
                             k: int = 10, watermark: str | None = None,
                             files_per_batch: int | None = None, width: str = BATCH) -> StreamingQuery:
    """Write every micro-batch's word counts per window of ``width`` under ``output``.

    With ``top_output`` each micro-batch also emits there the top ``k`` words of
    the windows it saw, from all their lines so far; ``read_window_top_words``
    returns the newest list of each window. Default trigger: a micro-batch every 10 seconds
    until stopped.

    Without ``watermark`` (the default) each micro-batch writes partial
    counts for the windows its lines fall in; nothing is ever dropped and
    no state is kept. With ``watermark`` (a delay such as ``"1 minute"``)
    the counts are kept in checkpointed state until the watermark passes a
    window's end; the window is then written once, complete, and its state
    dropped. Lines later than the delay are discarded by Spark, and the last
    windows wait for later lines to arrive.

    ``files_per_batch`` caps the files one micro-batch writes (the final
    aggregation then runs in that many tasks): a feed cut every 10 seconds
    otherwise writes one file per shuffle partition per micro-batch. Merge
    old partial counts with ``compact_window_word_counts``.
    """
    source = stream
    if watermark is not None:
        # Grouping on the window struct itself lets Spark tie the state to the
        # event-time watermark and drop it once the window is written.
        source = (stream.withWatermark("arrived_at", watermark)
                  .select(F.window("arrived_at", width).alias("w"), F.explode(tokens("value")).alias("word"))
                  .groupBy("w", "word").agg(F.count(F.lit(1)).alias("count"))
                  .select(F.col("w.start").alias("batch_start"), "word", "count"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch if watermark is not None else window_word_counts(batch, width)
        _replace_partition(counts.withColumn("hour", _hour("batch_start")), output, batch_id, files_per_batch, ["hour"])
        if top_output is not None:
            spark = batch.sparkSession
            touched = batch.select("batch_start" if watermark is not None else F.window("arrived_at", width).start.alias("batch_start"))
            hours = [r.hour for r in touched.select(_hour("batch_start").alias("hour")).distinct().collect()]
            counted = _partial_counts(spark, output, hours)
            windows = (counted.join(counted.filter(F.col("batch_id") == batch_id).select("batch_start").distinct(), "batch_start", "left_semi")
                       .groupBy("batch_start", "word").agg(F.sum("count").cast("bigint").alias("count")))
            best = top_words_per_window(windows, k).withColumn("hour", _hour("batch_start"))
            _replace_partition(best, top_output, batch_id, files_per_batch, ["hour"])

    return _start(source, handle, checkpoint, trigger or {"processingTime": BATCH})


def _partial_counts(spark: SparkSession, path: str, hours: Sequence[int] | None = None) -> DataFrame:
    """All partial counts under ``path``, which may hold none yet, or those of some
    hours. The latter lists no other hour's files, so the cost for a micro-batch
    doesn't grow with the age of the stream."""
    return read_written(spark, path, _COUNTS, None if hours is None else [f"hour={h}" for h in hours])


def read_window_top_words(spark: SparkSession, top_output: str) -> DataFrame:
    """The latest ``batch_start, rank, word, count`` that micro-batches emitted
    for each window."""
    emitted = read_written(spark, top_output, _TOP_WORDS)
    newest = emitted.groupBy("batch_start").agg(F.max("batch_id").alias("batch_id"))
    return emitted.join(newest, ["batch_start", "batch_id"], "left_semi").drop("hour", "batch_id")


def read_window_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """Final ``batch_start, word, count``: partial counts added up."""
    return (_partial_counts(spark, output)
            .groupBy("batch_start", "word")
            .agg(F.sum("count").cast("bigint").alias("count")))


def compact_window_word_counts(spark: SparkSession, output: str, target: str,
                               before: str | None = None) -> None:
    """Merge the partial counts under ``output`` into one row per window and
    word in a new table at ``target`` (Parquet, partitioned by the window's
    date), for windows starting before the timestamp ``before`` if given.
    Long-running feeds compact closed days this way so readers scan few
    files. ``target`` must not exist yet."""
    counts = read_window_word_counts(spark, output)
    if before is not None:
        counts = counts.filter(F.col("batch_start") < F.to_timestamp(F.lit(before)))
    (counts.withColumn("batch_date", F.to_date("batch_start"))
     .write.mode("errorifexists").partitionBy("batch_date").parquet(target))


def start_cumulative_word_count(stream: DataFrame, output: str, checkpoint: str,
                                trigger: dict | None = None,
                                files_per_batch: int | None = None) -> StreamingQuery:
    """Running word counts over everything received so far.

    A stateful streaming aggregation keeps one count per word in the
    checkpointed state store; in update mode each micro-batch writes only the
    words whose count changed, into its own ``batch_id`` partition. For a
    large vocabulary use the RocksDB state store provider
    (``spark.sql.streaming.stateStore.providerClass``), which keeps state on
    local disk instead of executor memory. The number of state partitions
    is ``spark.sql.shuffle.partitions`` at the query's first start and stays
    fixed in the checkpoint, so size it for the vocabulary before starting.
    """
    counts = (stream.select(F.explode(tokens("value")).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("count")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _replace_partition(batch, output, batch_id, files_per_batch)

    return _start(counts, handle, checkpoint, trigger or {"processingTime": BATCH}, output_mode="update")


def read_cumulative_word_count(spark: SparkSession, output: str) -> DataFrame:
    """The latest count of each word."""
    return (read_written(spark, output, _TOTALS).groupBy("word")
            .agg(F.max_by("count", "batch_id").cast("bigint").alias("count")))


def start_new_words(stream: DataFrame, known: DataFrame, output: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Collect the words of the stream that the lines of ``known`` (column ``line``)
    don't contain, read by ``read_new_words``.

    The known words are stored once, at the start. A micro-batch reduces its lines to
    one row per word before it looks them up, and writes a partial first time and
    count for each new one, so late and repeated lines need no state."""
    vocabulary = stored(known.select(F.explode(tokens("line")).alias("word")).distinct())

    def handle(batch: DataFrame, batch_id: int) -> None:
        heard = batch.select("arrived_at", F.explode(tokens("value")).alias("word")).where("word <> ''").groupBy("word").agg(
            F.min("arrived_at").alias("first_seen"), F.count(F.lit(1)).alias("count"))
        _replace_partition(heard.join(vocabulary, "word", "left_anti"), output, batch_id)

    return _start(stream, handle, checkpoint, trigger or {"processingTime": BATCH})


def read_new_words(spark: SparkSession, output: str) -> DataFrame:
    """``word, first_seen, count`` of every new word received so far."""
    return read_written(spark, output, _NEW_WORDS).groupBy("word").agg(
        F.min("first_seen").alias("first_seen"), F.sum("count").cast("bigint").alias("count"))


def merge_stretches(stretches: DataFrame, silence: str = SILENCE) -> DataFrame:
    """Bursts (``burst_start, burst_end, lines``) from stretches of lines (``first,
    last, lines``) that may overlap: two belong together if less than ``silence``
    lies between them."""
    micros = F.unix_micros("first")
    gap = F.expr(f"unix_micros(TIMESTAMP'1970-01-01 00:00:00 UTC' + INTERVAL {silence})")
    day = F.floor(micros / 86_400_000_000)
    # Stretches that start together are one, so that the order is total.
    merged = stretches.groupBy("first").agg(F.max("last").alias("last"), F.sum("lines").alias("lines"))
    behind = running_before(merged, F.unix_micros("last"), "heard", ["first"], day, how="max")
    opening = F.when(F.col("heard").isNull() | (micros - F.col("heard") >= gap), F.col("first"))
    started = running_before(behind.withColumn("opening", opening), F.col("opening"), "before", ["first"], day, how="max")
    return started.groupBy(F.coalesce("opening", "before").alias("burst_start")).agg(
        F.max("last").alias("burst_end"), F.sum("lines").cast("bigint").alias("lines"))


def start_bursts(stream: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                 silence: str = SILENCE) -> StreamingQuery:
    """Keep what is needed to tell bursts of lines apart, read by ``read_bursts``.

    Lines of one window as wide as the silence are always of one burst, so each
    micro-batch writes a row per window: its first and last arrival and its lines.
    A late line only adds such a row; it can join bursts whenever it comes, and no
    state is kept in memory."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.groupBy(F.window("arrived_at", silence)).agg(
            F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"), F.count(F.lit(1)).alias("lines"))
        _replace_partition(rows.drop("window"), output, batch_id)

    return _start(stream, handle, checkpoint, trigger or {"processingTime": BATCH})


def read_bursts(spark: SparkSession, output: str, silence: str = SILENCE) -> DataFrame:
    """``burst_start, burst_end, lines`` of every burst received so far."""
    return merge_stretches(read_written(spark, output, _STRETCHES), silence)


def start_lines_archive(stream: DataFrame, output: str, checkpoint: str,
                        trigger: dict | None = None, files_per_batch: int | None = None) -> StreamingQuery:
    """Append every received row, with its UTC ``arrival_date``, to a Parquet
    table partitioned by that date. The file sink commits each micro-batch
    in its log, so rows are written exactly once across restarts; read the
    table with ``spark.read.parquet(output)`` to see committed rows only."""
    rows = stream.select("seq", "arrived_at", "value", F.to_date(
        F.to_utc_timestamp("arrived_at", F.current_timezone())).alias("arrival_date"))
    return start_table_append(rows, output, checkpoint, trigger, ["arrival_date"], files_per_batch)


# DuckDB statements over the ``feed_lines`` table, used as oracles.
FIRST_DELIVERIES_SQL = "SELECT DISTINCT seq, arrived_at, value FROM feed_lines"
BURSTS_SQL = """
SELECT min(arrived_at) AS burst_start, max(arrived_at) AS burst_end, count(*) AS lines FROM (
  SELECT arrived_at, sum(opens) OVER (ORDER BY arrived_at ROWS UNBOUNDED PRECEDING) AS burst FROM (
    SELECT arrived_at, CASE WHEN arrived_at - lag(arrived_at) OVER (ORDER BY arrived_at) < INTERVAL '30 seconds' THEN 0 ELSE 1 END AS opens
    FROM feed_lines)) GROUP BY burst
"""
_DUCKDB_FEED_TOKENS = """
WITH arrays AS (
  SELECT time_bucket(INTERVAL '10 seconds', arrived_at AT TIME ZONE 'UTC') AS batch_start,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM feed_lines
), toks AS (SELECT batch_start, unnest(t) AS word FROM arrays)
"""
# Also over ``corpus_lines``, whose lines may end in a carriage return.
NEW_WORDS_SQL = """
WITH known AS (SELECT DISTINCT unnest(string_split(regexp_replace(value, '\\r$', ''), ' ')) AS word FROM corpus_lines),
heard AS (SELECT arrived_at AT TIME ZONE 'UTC' AS arrived_at, unnest(string_split(value, ' ')) AS word FROM feed_lines)
SELECT word, min(arrived_at) AS first_seen, count(*) AS count FROM heard
WHERE word <> '' AND word NOT IN (SELECT word FROM known WHERE word IS NOT NULL) GROUP BY 1
"""
RISING_WORDS_SQL = _DUCKDB_FEED_TOKENS + """
, counts AS (SELECT time_bucket(INTERVAL '10 minutes', batch_start) AS window_start, word, count(*) AS count
             FROM toks GROUP BY 1, 2),
risen AS (SELECT c.window_start, c.word, c.count, c.count - coalesce(p.count, 0) AS rise
          FROM counts c LEFT JOIN counts p ON p.word = c.word AND p.window_start + INTERVAL '10 minutes' = c.window_start)
SELECT window_start, CAST(rank AS INTEGER) AS rank, word, count, rise FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY rise DESC, word) AS rank FROM risen WHERE rise > 0)
WHERE rank <= 10
"""
STREAM_WORD_COUNT_SQL = _DUCKDB_FEED_TOKENS + "SELECT batch_start, word, count(*) AS count FROM toks GROUP BY 1, 2"
STREAM_BATCH_TOP_WORDS_SQL = _DUCKDB_FEED_TOKENS + """
SELECT batch_start, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT batch_start, word, count,
         row_number() OVER (PARTITION BY batch_start ORDER BY count DESC, word) AS rank
  FROM (SELECT batch_start, word, count(*) AS count FROM toks GROUP BY 1, 2))
WHERE rank <= 10
"""
STREAM_WORD_COUNT_JOB_SQL = _DUCKDB_FEED_TOKENS + """
SELECT batch_start, word, count FROM (
  SELECT batch_start, word, count,
         row_number() OVER (PARTITION BY batch_start ORDER BY count DESC, word) AS rank
  FROM (SELECT batch_start, word, count(*) AS count FROM toks GROUP BY 1, 2))
WHERE rank <= 10
"""
STREAM_CUMULATIVE_WORD_COUNT_SQL = _DUCKDB_FEED_TOKENS + "SELECT word, count(*) AS count FROM toks GROUP BY 1"
STREAM_TEXT_LINES_SQL = "SELECT value FROM feed_lines"
STREAM_SPLIT_WORDS_SQL = """
WITH arrays AS (
  SELECT seq, arrived_at,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM feed_lines
)
SELECT seq, arrived_at, CAST(unnest(range(1, len(t) + 1)) AS INTEGER) AS pos, unnest(t) AS word FROM arrays
"""
FEED_LATENESS_SQL = """
WITH m AS (
  SELECT arrived_at,
         max(arrived_at) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM feed_lines
)
SELECT time_bucket(INTERVAL '10 seconds', arrived_at AT TIME ZONE 'UTC') AS batch_start,
       count(*) AS lines,
       count(*) FILTER (WHERE arrived_at < prior) AS late_lines,
       max(CASE WHEN arrived_at < prior THEN (epoch_us(prior) - epoch_us(arrived_at)) / 1000000.0 END)
         AS max_lateness_seconds
FROM m GROUP BY 1
"""
STREAM_LINES_ARCHIVE_SQL = """
SELECT seq, arrived_at, value, CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS arrival_date FROM feed_lines
"""
