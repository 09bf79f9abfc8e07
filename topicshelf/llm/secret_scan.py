"""Credential detection and classification by distinct repository and owner counts.

A value found under many unrelated owners is assumed to come from documentation or a template. A
random-looking value with a single owner is probably live. Values are hashed on extraction, so no
plaintext secret reaches a shuffle, a scratch table or the output. The scan uses column expressions
only.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from topicshelf.llm.frames import evaluate_once, store


@dataclass(frozen=True)
class Detector:
    """A regex rule for detecting one kind of secret.

    The value is capture group ``value_group`` of a leftmost match of ``pattern``. Matches whose
    value is shorter than ``min_length`` are dropped. A ``speculative`` kind has no distinctive
    format, so it is reported only when its verdict is ``live``.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    speculative: bool = False


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=6,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24,}"),
)
# Matches long tokens that contain digits, lowercase letters and uppercase letters.
OPAQUE = Detector(
    "opaque",
    r"(?<![\w+-])(?=[\w+-]{20})(?=[\w+-]*\d)(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])[\w+-]+",
    speculative=True,
)

PLACEHOLDER = "(?i)example|sample|dummy|changeme|placeholder|password|your|xxxx|123456"
MIN_DISTINCT_CHARACTERS = 6


@dataclass(frozen=True)
class ScanSettings:
    """The detectors to run and the owner and repository thresholds for an ``example`` verdict."""

    detectors: Sequence[Detector] = (*BASE_DETECTORS, OPAQUE)
    example_owners: int = 3
    example_repositories: int = 5


def scan_secrets(
    docs: DataFrame,
    settings: ScanSettings = ScanSettings(),
    owner: str = "source",
    repository: str = "doc_id",
) -> DataFrame:
    """Return each row's ``doc_id`` and its ``findings``, sorted by start and then by detector.

    A finding has the ``start`` and exclusive ``end`` of the full match in code points, ``kind``,
    ``value_sha256``, the value's distinct ``owners`` and ``repositories`` counts in the corpus, and
    a ``verdict``. In order of precedence, the verdicts are ``example`` (widely copied),
    ``placeholder`` (does not look random), ``live`` (one owner) and ``shared``. ``owner`` and
    ``repository`` name the columns to count by.

    Null or empty text has no findings. Null counts as one owner or repository. Every row is
    returned, even with a null id, and duplicate rows do not affect the counts. Long texts are not
    truncated, and empty input produces empty output.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    matches = [
        _extract_matches(text, rank, detector)
        for rank, detector in enumerate(settings.detectors)
    ]
    scanned = store(
        docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            col(owner).alias("owner"),
            col(repository).alias("repository"),
            concat(*matches).alias("matches"),
        )
    )
    candidates = scanned.select(
        "row", "owner", "repository", posexplode("matches").alias("number", "match")
    ).select("row", "owner", "repository", "number", "match.*")

    classified = (
        _with_offsets(candidates)
        .join(
            store(_count_ownership(candidates.filter("is_long_enough"))), "value_sha256"
        )
        .withColumn("verdict", _verdict(settings))
        .filter("is_long_enough AND (verdict = 'live' OR NOT speculative)")
    )
    finding = struct(
        "start", "end", "kind", "value_sha256", "owners", "repositories", "verdict"
    )
    sorted_findings = sort_array(
        collect_list(struct("start", "rank", finding.alias("finding")))
    )
    findings = classified.groupBy("row").agg(
        sorted_findings["finding"].alias("findings")
    )
    return scanned.join(findings, "row", "left").select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )


def _extract_matches(text: Column, rank: int, detector: Detector) -> Column:
    """Extract a detector's matches, each with its length and the gap since the previous match."""

    def build_match(match: Column, gap: Column) -> Column:
        value = regexp_extract(match, detector.pattern, detector.value_group)
        return struct(
            lit(rank).alias("rank"),
            lit(detector.kind).alias("kind"),
            lit(detector.speculative).alias("speculative"),
            length(gap).alias("gap"),
            length(match).alias("length"),
            (length(value) >= detector.min_length).alias("is_long_enough"),
            _looks_random(value).alias("looks_random"),
            sha2(rtrim(value, lit(".")), 256).alias("value_sha256"),
        )

    def zip_with_gaps(matches: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(matches))
        return when(size(matches) > 0, zip_with(matches, gaps, build_match)).otherwise(
            array()
        )

    return evaluate_once(
        regexp_extract_all(text, lit(detector.pattern), 0), zip_with_gaps
    )


def _looks_random(value: Column) -> Column:
    has_diverse_chars = (
        size(array_distinct(split(value, ""))) >= MIN_DISTINCT_CHARACTERS
    )
    return (
        has_diverse_chars
        & value.rlike("[0-9]|[a-z][A-Z]|^AKIA")
        & ~value.rlike(PLACEHOLDER)
    )


def _with_offsets(candidates: DataFrame) -> DataFrame:
    window = Window.partitionBy("row", "rank").orderBy("number")
    with_end = candidates.withColumn(
        "end", F.sum(col("gap") + col("length")).over(window)
    )
    return with_end.withColumn("start", col("end") - col("length"))


def _count_ownership(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per value.

    Each stage aggregates map-side before shuffling, so a common value does not become a hot key.
    """
    ownership = candidates.select("value_sha256", "owner", "repository").distinct()
    repos_per_owner = ownership.groupBy("value_sha256", "owner").count()
    return repos_per_owner.groupBy("value_sha256").agg(
        count("*").alias("owners"), F.sum("count").alias("repositories")
    )


def _verdict(settings: ScanSettings) -> Column:
    has_many_owners = col("owners") >= settings.example_owners
    has_many_repositories = col("repositories") >= settings.example_repositories
    return (
        when(has_many_owners & has_many_repositories, "example")
        .when(~col("looks_random"), "placeholder")
        .when(col("owners") == 1, "live")
        .otherwise("shared")
    )
