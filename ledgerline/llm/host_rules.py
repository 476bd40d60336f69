"""Quality rules judged by host: what most documents of a host fail, the host fails.

Each document is measured once.  A few rules on these measures fail or pass it, and
failures are summed per host.  A host with three documents says little about itself,
so its rates are shrunk towards those of all hosts: a beta distribution is fitted to
the rates of each rule (an empirical prior), and the host's own documents update it.
A host whose shrunk rate is too high for any rule loses all its documents.

All measures come from array functions of one row, so nothing but sums per host is
shuffled, and a host with a third of all documents is one row per task there.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.relational import broadcast_if_bounded
from ledgerline.sources.workspace import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Words in a window that counts as a repetition when the text holds it again.
WINDOW = 5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Rules on the measures that a document fails on its own account.
DOCUMENT_RULES = {
    "few_words": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}

# Rules that only count against the host.
HOST_RULES = DOCUMENT_RULES | {
    "many_symbols": "10 * n_symbols > n_words",
    "long_words": "word_chars > 15 * n_words",
    "repeated_lines": "10 * n_dup_lines > n_words",
}

# A host is rejected when more than this share of its documents fails one rule.
MAX_RATE = 0.5

# The prior counts for at least so many documents, so that a handful of failures never condemns a host.
LEAST_STRENGTH = 10.0


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _windows(words: Column) -> Column:
    """A hash for each run of ``WINDOW`` words, in text order."""
    starts = F.sequence(F.lit(1), F.size(words) - (WINDOW - 1))
    return F.transform(starts, lambda start: F.xxhash64(F.slice(words, start, WINDOW)))


def _covered(places: Column) -> Column:
    """How many words the windows at the ascending ``places`` cover together."""
    new_words = F.transform(places, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))))
    return F.aggregate(new_words, F.lit(0), lambda total, n: total + n)


def _repeated_places(windows: Column) -> Column:
    """The places of windows that occur more than once: neighbours once all are sorted."""
    ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))

    def repeated(ranked: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(ranked, i)["hash"] == x["hash"], F.lit(False))
        return F.filter(ranked, lambda x, i: same(x, i - 1) | same(x, i + 1))["place"]

    return F.sort_array(_let(ranked, repeated))


def repeated_words(words: Column) -> Column:
    """How many words stand in a window that the text holds twice or more, its first occurrence included."""
    count = lambda windows: F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        _let(_repeated_places(windows), _covered)
    )
    return F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(_let(_windows(words), count))


def text_measures(text: Column) -> Column:
    """A struct of ``MEASURES``, all long, for a whole text; null has no words."""
    text = F.coalesce(text, F.lit(""))
    bare = reduce(lambda left, space: F.replace(left, F.lit(space), F.lit("")), " \t\n\x0b\x0c\r", text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    per_words = _let(words, lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    counts = {
        "n_words": per_words["n_words"],
        "word_chars": F.length(bare),
        "n_symbols": F.octet_length(text) - F.octet_length(F.translate(text, SYMBOLS, "")),
        "n_dup_lines": _let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
        "n_repeat_words": per_words["n_repeat_words"],
    }
    return F.struct(*[counts[name].cast("long").alias(name) for name in MEASURES])


def beta_prior(hosts: DataFrame, failures: str, documents: str = "documents") -> tuple[float, float | None]:
    """Mean and strength (in documents) of a beta distribution fitted to the failure rates of all hosts.

    The spread of the rates beyond what chance gives hosts of these sizes sets the
    strength.  None stands for no such spread: all hosts then have the mean rate.
    """
    f, n = F.col(failures).cast("double"), F.col(documents).cast("double")
    total, failed, squares, sizes, k = hosts.agg(
        F.sum(n), F.sum(f), F.sum(f * f / n), F.sum(n * n), F.count(F.lit(1))
    ).first()
    mean = failed / total if total else 0.0
    if k < 2 or not 0 < mean < 1:
        return mean, None
    spread = (squares - total * mean * mean) / (mean * (1 - mean))
    correlation = (spread - (k - 1)) / (total - sizes / total - (k - 1)) if total > k else 0.0
    return (mean, None) if correlation <= 0 else (mean, max(LEAST_STRENGTH, 1 / correlation - 1))


def host_verdicts(measured: DataFrame, host: str = "host", max_rate: float = MAX_RATE) -> DataFrame:
    """One row per host: its documents, the shrunk failure rate of each of ``HOST_RULES``, and ``rejected``."""
    failures = [F.sum(F.expr(rule).cast("long")).alias(name) for name, rule in HOST_RULES.items()]
    hosts = materialize(measured.groupBy(host).agg(F.count(F.lit(1)).alias("documents"), *failures), "host-failures")
    rates = {}
    for name in HOST_RULES:
        mean, strength = beta_prior(hosts, name)
        rates[name] = (
            F.lit(mean) if strength is None else (F.col(name) + mean * strength) / (F.col("documents") + strength)
        )
    return hosts.select(
        host, "documents", *[rate.alias(f"{name}_rate") for name, rate in rates.items()],
        F.greatest(*[rate > max_rate for rate in rates.values()]).alias("rejected"),
    )


def judged_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", max_rate: float = MAX_RATE
) -> DataFrame:
    """``id``, the ``MEASURES``, ``base_failed``, ``host_rejected`` and ``kept`` for every row of ``docs``.

    Null texts have no words and fail.  Rows without a host form no host: only the
    document rules judge them, and they don't enter the prior.  Repeated rows count as
    often as they stand there.  An empty table gives an empty result, and columns other
    than the three named are not read.
    """
    measured = docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), text_measures(F.col(text_col)).alias("m"))
    measured = materialize(measured.select("id", "host", "m.*"), "text-measures")
    verdicts = host_verdicts(measured.where("host is not null"), max_rate=max_rate)
    rejected = materialize(verdicts.where("rejected").select(F.col("host").alias("rejected_host")), "rejected-hosts")
    base_failed = F.greatest(*[F.expr(rule) for rule in DOCUMENT_RULES.values()])
    host_rejected = F.col("rejected_host").isNotNull()
    return (
        measured.join(broadcast_if_bounded(rejected), F.col("host") == F.col("rejected_host"), "left")
        .withColumns({"base_failed": base_failed, "host_rejected": host_rejected})
        .select("id", *MEASURES, "base_failed", "host_rejected", (~F.col("base_failed") & ~F.col("host_rejected")).alias("kept"))
    )


def keep_judged(docs: DataFrame, text_col: str = "text", host_col: str = "source", max_rate: float = MAX_RATE) -> DataFrame:
    """The rows of ``docs`` that pass the document rules and whose host is not rejected, columns unchanged."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), text_measures(F.col(text_col)).alias("measures"))
    rows = rows.select("row", F.col(f"row.{host_col}").alias("host"), "measures.*")
    rejected = host_verdicts(rows.where("host is not null"), max_rate=max_rate).where("rejected").select("host")
    for rule in DOCUMENT_RULES.values():
        rows = rows.where(~F.expr(rule))
    return rows.join(broadcast_if_bounded(materialize(rejected, "rejected-hosts")), "host", "left_anti").select("row.*")
