"""Telemetry from a test line: decode, validate, de-duplicate, summarise.

Messages carry a key (``foo``), a JSON ``value`` and their topic position
(``msg_partition``, ``msg_offset``) and arrival time (``received_at``).
One serial number sends a large share of all messages, so per-serial
reports aggregate partially before the shuffle, and the ordered
computations (state changes, gaps) are split by event hour before they
meet the serial.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lastro.functions import telemetry as TM
from lastro.functions.dates import utc_micros
from lastro.operators.columns import with_computed_once
from lastro.sinks.files import replace_parquet

POSITION = ["msg_partition", "msg_offset"]
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000
# Ordered per-serial scans are cut into buckets of this many milliseconds of
# event time, so one serial's history is spread over many tasks.
SCAN_BUCKET_MS = MS_PER_HOUR
# Payload fields of the latest state per serial number.
STATE_FIELDS = ["SNR", "Timestamp", "TTNR", "State", "T3", "pT"]


def with_raw(messages: DataFrame) -> DataFrame:
    """Messages with the variant-typed payload in ``raw`` (parsed once)."""
    return with_computed_once(messages, TM.parse_raw(F.col("value")), "raw")


def with_payload(messages: DataFrame, names: list[str] = TM.PAYLOAD_NAMES) -> DataFrame:
    """Messages with the decoded payload fields ``names`` in struct ``p``;
    the parser skips the others.

    Most messages are decoded by one typed parse.  Only a message whose
    typed parse reports a JSON type mismatch (or holds quoted special
    numbers) is parsed again with every field as VARIANT and decoded field
    by field.  Each step is computed once per row.
    """
    fast = with_computed_once(messages, TM.parse_fast(F.col("value"), names), "_fast")
    flagged = with_computed_once(fast, TM.fast_is_exact(F.col("value"), F.col("_fast")), "_exact")
    raw = with_computed_once(flagged, F.when(~F.col("_exact"), TM.parse_raw(F.col("value"), names)), "_raw")
    payload = F.when(
        F.col("_exact"), F.struct(*TM.fast_fields(F.col("_fast.value"), names), F.lit(True).alias("_decodable"))
    ).otherwise(
        F.struct(*TM.decoded_fields(F.col("_raw"), names), F.col("_raw").isNotNull().alias("_decodable"))
    )
    out = with_computed_once(raw, payload, "p")
    return out.drop("_fast", "_exact", "_raw")


def decode_telemetry(messages: DataFrame) -> DataFrame:
    """The eighteen typed payload columns of every message."""
    return with_payload(messages).select(*[F.col("p")[n].alias(n) for n in TM.PAYLOAD_NAMES])


def decoded_with_position(messages: DataFrame, names: list[str] = TM.PAYLOAD_NAMES, extra: list[str] = ()) -> DataFrame:
    """Decodable messages with their position, arrival and the payload fields ``names``."""
    r = with_payload(messages, names)
    return r.where(F.col("p._decodable")).select(
        *POSITION, "received_at", *extra, *[F.col("p")[n].alias(n) for n in names]
    )


def quarantine_telemetry(messages: DataFrame) -> DataFrame:
    """Messages that break the payload schema, with the first broken rule."""
    r = with_raw(messages).select(*POSITION, "value", TM.rejection_reason(F.col("value"), F.col("raw")).alias("reason"))
    return r.where(F.col("reason").isNotNull()).select(*POSITION, "reason", "value")


def split_valid(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid messages with decoded payload, rejected messages with reason)."""
    r = with_raw(messages).select(
        "*", TM.rejection_reason(F.col("value"), F.col("raw")).alias("reason")
    )
    valid = r.where(F.col("reason").isNull()).select(*POSITION, "received_at", *TM.decoded_fields(F.col("raw")))
    bad = r.where(F.col("reason").isNotNull()).select(*POSITION, "reason", "value")
    return valid, bad


def write_quarantine(messages: DataFrame, target: str) -> DataFrame:
    """Write rejected messages with their reason to a quarantine folder
    (replacing its content) and return it read back."""
    return replace_parquet(quarantine_telemetry(messages), target)


def encode_telemetry(messages: DataFrame) -> DataFrame:
    """Valid messages re-encoded as JSON text that decodes to the same
    values."""
    valid, _ = split_valid(messages)
    return valid.select(*POSITION, TM.encode_payload({n: F.col(n) for n in TM.PAYLOAD_NAMES}).alias("payload_json"))


def dedupe_telemetry(messages: DataFrame) -> DataFrame:
    """The first delivery (arrival, then position) of each payload ``_id``."""
    d = decoded_with_position(messages, ["_id"], ["value"]).where(F.col("_id").isNotNull())
    first = d.groupBy("_id").agg(
        F.min_by(F.struct("msg_partition", "msg_offset", "received_at", "value"), F.struct("received_at", *POSITION)).alias("m")
    )
    return first.select("_id", "m.msg_partition", "m.msg_offset", "m.received_at", "m.value")


def deduped_decoded(messages: DataFrame, columns: list[str] = TM.PAYLOAD_NAMES) -> DataFrame:
    """Decoded payload ``columns`` of the first delivery of each ``_id``.

    Messages are decoded once; the first delivery per ``_id`` is chosen with
    ``min_by`` (partially aggregated), carrying only the needed decoded
    fields through the shuffle instead of the raw text.
    """
    keep = [c for c in columns if c != "_id"]
    return first_deliveries(decoded_with_position(messages, ["_id", *keep]), keep)


def first_deliveries(decoded: DataFrame, keep: list[str]) -> DataFrame:
    """``_id`` and the fields ``keep`` of the first delivery of each ``_id``."""
    first = decoded.where(F.col("_id").isNotNull()).groupBy("_id").agg(
        F.min_by(F.struct(*keep), F.struct("received_at", *POSITION)).alias("m")
    )
    return first.select("_id", *[F.col("m")[c].alias(c) for c in keep])


def _event_ms() -> F.Column:
    return F.col("Timestamp")["$date"]


def latest_by_serial(decoded: DataFrame) -> DataFrame:
    """Newest state per serial number by event time (ties: later arrival,
    then position).  Input: ``decoded_with_position`` rows."""
    d = decoded.where(F.col("SNR").isNotNull() & _event_ms().isNotNull())
    order = F.struct(_event_ms().alias("ms"), "received_at", *POSITION)
    best = d.groupBy("SNR").agg(
        F.max_by(F.struct(_event_ms().alias("ms"), "TTNR", "State", "T3", "pT", "received_at", *POSITION), order).alias("m")
    )
    return best.select("SNR", F.timestamp_millis(F.col("m.ms")).alias("event_time"), "m.TTNR", "m.State", "m.T3", "m.pT")


def telemetry_latest_by_serial(messages: DataFrame) -> DataFrame:
    return latest_by_serial(decoded_with_position(messages, STATE_FIELDS))


def _clean(c: str) -> F.Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def telemetry_hourly_stats(messages: DataFrame) -> DataFrame:
    """Per serial and event hour (UTC): messages and T3 / pT statistics,
    ignoring NULL and NaN readings.  Each message counts in its event
    hour however late it arrived."""
    d = deduped_decoded(messages, ["SNR", "Timestamp", "T3", "pT"]).where(
        F.col("SNR").isNotNull() & _event_ms().isNotNull()
    )
    hour = F.timestamp_millis(F.floor(_event_ms() / MS_PER_HOUR) * MS_PER_HOUR)
    return d.groupBy("SNR", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.avg(_clean("T3")).alias("t3_avg"),
        F.min(_clean("T3")).alias("t3_min"),
        F.max(_clean("T3")).alias("t3_max"),
        F.avg(_clean("pT")).alias("pt_avg"),
    )


def telemetry_arrival_lag(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Arrival lag (seconds from event time to arrival, UTC) per serial:
    exact count and maximum, approximate median and 90th percentile."""
    d = decoded_with_position(messages, ["SNR", "Timestamp"]).where(F.col("SNR").isNotNull() & _event_ms().isNotNull())
    lag = ((utc_micros(F.col("received_at")) - _event_ms() * 1000) / 1e6).alias("lag")
    return d.select("SNR", lag).groupBy("SNR").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.max("lag").alias("lag_max_s"),
        F.percentile_approx("lag", 0.5, accuracy).alias("lag_p50_s"),
        F.percentile_approx("lag", 0.9, accuracy).alias("lag_p90_s"),
    )


def telemetry_state_changes(messages: DataFrame) -> DataFrame:
    """How often each serial changes state, in event-time order.

    Ordering a hot serial's whole history in one task would not scale, so
    the sequence is cut into event-time hours: changes inside an hour are
    counted in parallel per (serial, hour), and each hour hands its first
    and last state to a second, small pass (one row per serial and hour)
    that adds the changes across hour boundaries.
    """
    d = deduped_decoded(messages, ["_id", "SNR", "Timestamp", "State"]).where(
        F.col("SNR").isNotNull() & _event_ms().isNotNull() & F.col("State").isNotNull()
    ).select("SNR", _event_ms().alias("ms"), "_id", "State", F.floor(_event_ms() / SCAN_BUCKET_MS).alias("bucket"))
    in_day = Window.partitionBy("SNR", "bucket").orderBy("ms", "_id")
    flagged = d.select(
        "SNR", "bucket", "ms", "_id", "State",
        (F.lag("State").over(in_day) != F.col("State")).cast("int").alias("chg"),
    )
    days = flagged.groupBy("SNR", "bucket").agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("chg"), F.lit(0)).alias("chg"),
        F.min_by("State", F.struct("ms", "_id")).alias("first_state"),
        F.max_by("State", F.struct("ms", "_id")).alias("last_state"),
        F.min("ms").alias("first_ms"),
        F.max("ms").alias("last_ms"),
    )
    across = Window.partitionBy("SNR").orderBy("bucket")
    joined = days.select(
        "*", (F.lag("last_state").over(across) != F.col("first_state")).cast("int").alias("edge")
    )
    return joined.groupBy("SNR").agg(
        F.sum("n").alias("n_messages"),
        (F.sum("chg") + F.coalesce(F.sum("edge"), F.lit(0))).cast("bigint").alias("n_changes"),
        F.timestamp_millis(F.min("first_ms")).alias("first_event"),
        F.timestamp_millis(F.max("last_ms")).alias("last_event"),
    )


def state_time_by_day(messages: DataFrame) -> DataFrame:
    """How long each serial spent in each state per UTC day, in milliseconds.

    A message's state holds until the serial's next message; the last one adds
    no time.  As in :func:`telemetry_state_changes`, messages are ordered within
    hours, and one row per serial and hour carries the state over to the next
    hour with messages.  Only that time can cross midnight, where it is split.
    """
    d = deduped_decoded(messages, ["SNR", "Timestamp", "State"]).where(
        F.col("SNR").isNotNull() & _event_ms().isNotNull() & F.col("State").isNotNull()
    ).select("SNR", _event_ms().alias("ms"), "_id", "State", F.floor(_event_ms() / SCAN_BUCKET_MS).alias("bucket"))
    in_hour = Window.partitionBy("SNR", "bucket").orderBy("ms", "_id")
    steps = d.select("SNR", "bucket", "State", "ms", "_id", (F.lead("ms").over(in_hour) - F.col("ms")).alias("held"))
    states = steps.groupBy("SNR", "bucket", "State").agg(
        F.sum("held").alias("held"), F.min("ms").alias("first"), F.max(F.struct("ms", "_id")).alias("last")
    )
    hours = states.groupBy("SNR", "bucket").agg(
        F.collect_list(F.struct("State", "held")).alias("inside"),
        F.min("first").alias("first"),
        F.max(F.struct("last", "State")).alias("last"),
    )
    across = Window.partitionBy("SNR").orderBy("bucket")
    hours = hours.select(
        "SNR", "inside", "last.State", F.col("last.last.ms").alias("start"), F.lead("first").over(across).alias("end"),
        F.floor(F.col("bucket") * SCAN_BUCKET_MS / MS_PER_DAY).alias("day"),
    )

    def on_day(day: F.Column) -> F.Column:
        held = F.least("end", (day + 1) * MS_PER_DAY) - F.greatest("start", day * MS_PER_DAY)
        return F.struct(day.alias("day"), F.col("State").alias("State"), held.alias("held"))

    inside = F.transform("inside", lambda s: F.struct(F.col("day").alias("day"), s["State"].alias("State"), s["held"].alias("held")))
    carried = F.transform(F.sequence("day", F.floor(F.col("end") / MS_PER_DAY)), on_day)
    none = F.array().cast("array<struct<day:bigint,State:bigint,held:bigint>>")
    spans = hours.select("SNR", F.inline(F.concat(inside, F.coalesce(carried, none))))
    total = spans.groupBy("SNR", "day", "State").agg(F.sum("held").alias("duration_ms")).where("duration_ms > 0")
    return total.select("SNR", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "State", "duration_ms")


def telemetry_waveform_stats(messages: DataFrame) -> DataFrame:
    """Per message with a non-empty waveform: count, mean, min, max and
    population standard deviation of its non-NULL, non-NaN samples."""
    d = decoded_with_position(messages, ["a_01X"]).where(F.size("a_01X") > 0)
    good = F.filter("a_01X", lambda x: x.isNotNull() & ~F.isnan(x))
    s = d.select(*POSITION, good.alias("w"))
    n = F.size("w")
    mean = F.aggregate("w", F.lit(0.0), lambda a, x: a + x) / n
    s = s.select(*POSITION, "w", n.cast("int").alias("n_samples"), F.when(n > 0, mean).alias("wave_mean"))
    var = F.aggregate("w", F.lit(0.0), lambda a, x: a + (x - F.col("wave_mean")) * (x - F.col("wave_mean"))) / F.col("n_samples")
    return s.select(
        *POSITION,
        "n_samples",
        "wave_mean",
        F.when(F.col("n_samples") > 0, F.array_min("w")).alias("wave_min"),
        F.when(F.col("n_samples") > 0, F.array_max("w")).alias("wave_max"),
        F.when(F.col("n_samples") > 0, F.sqrt(var)).alias("wave_std"),
    )


def telemetry_signal_quantiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per part number: exact message count and approximate median and
    90th percentile of T3 and pT (NULL and NaN readings ignored)."""
    d = decoded_with_position(messages, ["TTNR", "T3", "pT"]).where(F.col("TTNR").isNotNull())
    return d.groupBy("TTNR").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.percentile_approx(_clean("T3"), 0.5, accuracy).alias("t3_p50"),
        F.percentile_approx(_clean("T3"), 0.9, accuracy).alias("t3_p90"),
        F.percentile_approx(_clean("pT"), 0.5, accuracy).alias("pt_p50"),
        F.percentile_approx(_clean("pT"), 0.9, accuracy).alias("pt_p90"),
    )


def archive_rows(messages: DataFrame) -> DataFrame:
    """Decoded messages with position and UTC event day."""
    decoded = with_payload(messages).select(*POSITION, *[F.col("p")[n].alias(n) for n in TM.PAYLOAD_NAMES])
    day = F.date_from_unix_date(F.floor(_event_ms() / MS_PER_DAY).cast("int"))
    return decoded.withColumn("event_date", day)


def archive_telemetry_by_day(messages: DataFrame, target: str) -> DataFrame:
    """Write decoded telemetry partitioned by event day (replacing the
    folder's content) and return the folder read back."""
    return replace_parquet(archive_rows(messages), target, ["event_date"])


def telemetry_gaps(messages: DataFrame, min_gap_s: float = 900.0) -> DataFrame:
    """Event-time gaps longer than ``min_gap_s`` seconds between consecutive
    messages of a serial number (first deliveries only), to spot line
    stoppages.

    Like the state-change count, the ordered scan is cut into event-time
    hours: a window over (serial, hour) finds the gaps inside an hour, of
    which there are fewer than an hour holds gaps of that length.  Each hour
    hands them, with its first and last event time, to a small second pass
    that adds the gaps spanning hour boundaries.  Messages are read once.
    """
    d = deduped_decoded(messages, ["SNR", "Timestamp"]).where(
        F.col("SNR").isNotNull() & _event_ms().isNotNull()
    ).select("SNR", _event_ms().alias("ms"), F.floor(_event_ms() / SCAN_BUCKET_MS).alias("bucket"))

    def gap(start: F.Column, end: F.Column) -> F.Column:
        return F.when(end - start > min_gap_s * 1000.0, F.struct(start.alias("start_ms"), end.alias("end_ms")))

    in_hour = Window.partitionBy("SNR", "bucket").orderBy("ms")
    steps = d.select("SNR", "bucket", "ms", gap(F.lag("ms").over(in_hour), F.col("ms")).alias("gap"))
    hours = steps.groupBy("SNR", "bucket").agg(
        F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms"), F.collect_list("gap").alias("inside")
    )
    across = Window.partitionBy("SNR").orderBy("bucket")
    before = gap(F.lag("last_ms").over(across), F.col("first_ms"))
    gaps = hours.select("SNR", "inside", before.alias("before")).select(
        "SNR", F.inline(F.array_compact(F.array_append("inside", F.col("before"))))
    )
    return gaps.select(
        "SNR",
        F.timestamp_millis("start_ms").alias("gap_start"),
        F.timestamp_millis("end_ms").alias("gap_end"),
        ((F.col("end_ms") - F.col("start_ms")) / 1000.0).alias("gap_s"),
    )


RUN_FIELDS = ["SNR", "Timestamp", "State", "T3"]


def telemetry_runs(decoded: DataFrame, max_pause_s: float = 900.0) -> DataFrame:
    """Test runs: messages of a serial without a pause above ``max_pause_s`` seconds.

    ``decoded`` has the position, arrival, ``_id`` and ``RUN_FIELDS`` of messages,
    redelivered ones included.  As in :func:`telemetry_gaps`, runs are cut within
    event-time hours first.  An hour's few pieces, with one entry for each state,
    are then joined across hours, so no task orders all messages of a hot serial.
    """
    d = first_deliveries(decoded, RUN_FIELDS).where(F.col("SNR").isNotNull() & _event_ms().isNotNull()).select(
        "SNR", _event_ms().alias("ms"), "State", _clean("T3").alias("T3"), F.floor(_event_ms() / SCAN_BUCKET_MS).alias("bucket")
    )
    pause_ms = max_pause_s * 1000.0
    in_hour = Window.partitionBy("SNR", "bucket").orderBy("ms")
    paused = d.select("*", (F.col("ms") - F.lag("ms").over(in_hour) > pause_ms).cast("int").alias("paused"))
    pieces = paused.select("*", F.coalesce(F.sum("paused").over(in_hour), F.lit(0)).alias("piece"))
    states = pieces.groupBy("SNR", "bucket", "piece", "State").agg(
        F.min("ms").alias("first"), F.max("ms").alias("last"), F.count(F.lit(1)).alias("n"),
        F.sum("T3").alias("t3_sum"), F.count("T3").alias("t3_n"), F.max("T3").alias("t3_max"),
    )
    pieces = states.groupBy("SNR", "bucket", "piece").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.collect_list(F.struct("State", "n", "t3_sum", "t3_n", "t3_max")).alias("states")
    )
    across = Window.partitionBy("SNR").orderBy("first")
    pause = F.col("first") - F.lag("last").over(across)
    starts = pieces.select("*", F.when(pause.isNull() | (pause > pause_ms), F.col("first")).alias("start"))
    runs = starts.select("SNR", "last", "states", F.last("start", ignorenulls=True).over(across).alias("start"))
    by_state = runs.select("SNR", "start", "last", F.inline("states")).groupBy("SNR", "start", "State").agg(
        F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("t3_sum").alias("t3_sum"), F.sum("t3_n").alias("t3_n"), F.max("t3_max").alias("t3_max")
    )
    return by_state.groupBy("SNR", "start").agg(
        F.timestamp_millis(F.max("last")).alias("run_end"),
        F.sum("n").alias("n_messages"),
        F.count("State").alias("n_states"),
        F.try_divide(F.sum("t3_sum"), F.sum("t3_n")).alias("t3_avg"),
        F.max("t3_max").alias("t3_max"),
    ).select("SNR", F.timestamp_millis("start").alias("run_start"), "run_end", "n_messages", "n_states", "t3_avg", "t3_max")
