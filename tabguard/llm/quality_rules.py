"""Rule-based quality filter with verdicts on whole hosts.

Every document is measured on its own. Failures are then added up by host,
the rate of each host is drawn towards the rate of all hosts by a beta prior
that is fitted to the hosts themselves, and a host that mostly publishes
failing documents is rejected as a whole. A host with few documents stays near
the common rate, so one bad page does not condemn it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabguard.llm.storage import lookup, saved
from tabguard.sources.tables import read_table

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A document also counts against its host with more symbols than this share of its characters.
MAX_SYMBOL_PERCENT = 10
#: A host is rejected when more than this share of its documents is expected to fail.
MAX_HOST_RATE = 0.5


def _repeat_words() -> Column:
    """Words that lie in a window of three words found twice or more in the text.

    Each window becomes one long: the upper bits of its hash, then its position.
    Once sorted, equal windows are neighbours.
    """
    return F.expr(
        """aggregate(
             transform(spots, (p, k) -> least(3, coalesce(get(spots, k + 1), p + 3) - p)),
             0L, (total, x) -> total + x)"""
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of every document's whole text to its row.

    The row of ``docs`` is kept as the struct ``row``, so its columns never
    clash with the measures: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words`` (long) and ``base_failed``. A null text
    has no words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.trim(body, F.lit(" \t\n\x0b\x0c\r"))
    # One projection for each array: later ones use it several times and must not compute it again.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), body.alias("body"), trimmed.alias("trimmed"))
    rows = rows.select("row", "body", F.when(F.col("trimmed") == "", F.expr("array()").cast("array<string>")).otherwise(F.split("trimmed", SPACE)).alias("words"))
    rows = rows.select(
        "row",
        "words",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.octet_length("body") - F.octet_length(F.regexp_replace("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split("body", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        # Smallest power of two above every position.
        F.expr("length(bin(size(words)))").alias("bits"),
    )
    kept = ["row", "n_words", "word_chars", "n_symbols"]
    rows = rows.withColumn("step", F.expr("shiftleft(1L, bits)")).select(
        *kept,
        "words",
        "bits",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        "step",
        F.expr(
            """CASE WHEN n_words < 4 THEN cast(array() AS array<bigint>) ELSE
               sort_array(transform(sequence(0L, n_words - 3),
                 i -> (xxhash64(get(words, int(i)), get(words, int(i + 1)), get(words, int(i + 2))) & -step) | i)) END"""
        ).alias("windows"),
    )
    kept.append("n_dup_lines")
    equal = """filter(windows, (v, k) -> ((v ^ get(windows, k + 1)) & -step) <=> 0L
                                        OR ((v ^ get(windows, k - 1)) & -step) <=> 0L)"""
    # The upper bits may agree by chance in a long text. What they leave is sorted again by the lower bits.
    rows = rows.select(
        *kept,
        "step",
        F.expr(
            f"""sort_array(transform(transform({equal}, v -> int(v & (step - 1))),
                  i -> shiftleft(xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)), bits) | i))"""
        ).alias("windows"),
    )
    rows = rows.select(*kept, F.expr(f"sort_array(transform({equal}, v -> v & (step - 1)))").alias("spots"))
    # Always true, but unlike other conditions not the same each time it is asked. So a filter on
    # the measures stays above them, and does not compute each array anew for every use of it.
    once = F.monotonically_increasing_id() >= 0
    rows = rows.select(*kept, F.when(once, _repeat_words()).alias("n_repeat_words"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return rows.withColumn("base_failed", failed)


def host_verdicts(measured: DataFrame, host: str, max_rate: float = MAX_HOST_RATE) -> DataFrame:
    """One row per host: ``host``, ``n_docs``, ``n_failed``, ``rate``, ``host_kept``.

    ``rate`` is the mean of the host's failure rate after its own documents are
    added to a beta prior, whose mean and spread are those of the raw rates of
    all hosts. Rows without a host are judged on their own only.
    """
    failed = F.col("base_failed") | (100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("word_chars"))
    hosts = (
        measured.where(F.col(host).isNotNull())
        .groupBy(F.col(host).alias("host"))
        .agg(F.count("*").alias("n_docs"), F.sum(failed.cast("long")).alias("n_failed"))
    )
    hosts = saved(hosts, "host_failures")
    m, v = hosts.agg(F.avg(F.col("n_failed") / F.col("n_docs")), F.var_pop(F.col("n_failed") / F.col("n_docs"))).first()
    m = min(max(m or 0.0, 1e-3), 1 - 1e-3)
    # Method of moments; rates that hardly differ give a strong prior, of at most 1,000 documents.
    weight = min(max(m * (1 - m) / v - 1, 1.0), 1000.0) if v else 1000.0
    rate = (F.col("n_failed") + F.lit(m * weight)) / (F.col("n_docs") + F.lit(weight))
    return hosts.withColumn("rate", rate).withColumn("host_kept", F.col("rate") <= max_rate)


def with_verdicts(measured: DataFrame, hosts: DataFrame, host: str) -> DataFrame:
    """Add ``kept``: the document passes its own rules and its host is not rejected."""
    verdicts = lookup(hosts.select(F.col("host").alias("judged_host"), "host_kept"))
    joined = measured.join(verdicts, F.col(host) == F.col("judged_host"), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True))).drop("judged_host", "host_kept")


def keep_good_documents(docs: DataFrame, host: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass, unchanged. Measured twice rather than stored with their texts."""
    measured = measure(docs)
    return with_verdicts(measured, host_verdicts(measured, f"row.{host}"), f"row.{host}").where("kept").select("row.*")


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document, judged with the other documents of its source."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    measured = saved(measure(docs).select("row.doc_id", "row.source", *columns), "document_rules")
    return with_verdicts(measured, host_verdicts(measured, "source"), "source").select("doc_id", *columns, "kept")
