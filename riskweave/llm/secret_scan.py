"""Secret scanning based on corpus-wide ownership frequency, using only built-in Spark functions.

Patterns alone cannot distinguish a leaked key from a tutorial example. Frequency can: an example appears under many
owners, a real credential under one. Candidates are hashed during the scan, so plaintext secrets are never shuffled
or written, and each hash is classified by the number of distinct repositories and owners it appears in.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.operators.skew import skew_aware_join
from riskweave.storage.workspace import stage


@dataclass(frozen=True)
class Detector:
    """A regex whose capture ``group`` is a candidate secret if it has at least ``least_length`` characters.

    The group must extend to the end of the match.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1


BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)
# Too noisy to report on a pattern match alone: long mixed-case strings with digits, and passwords in URLs.
LOOSE_DETECTORS = (
    Detector(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*\d)(?=[\w+-]*[a-z])(?=[\w+-]*[A-Z])[\w+-]+",
    ),
    Detector("url", r"://[^\s/:@]++:([^\s/@]++)(?=@)", 1, 6),
)
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|x{6}|12345678"
)
MIN_RANDOM_LENGTH = 10
MIN_DISTINCT_CHARS = 7
MIN_EXAMPLE_OWNERS = 3
MIN_EXAMPLE_REPOSITORIES = 10

_PROVENANCE_COLUMNS = ["doc_id", "repository", "owner", "text_hash"]


def find_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    detectors: Sequence[Detector] = BASE_DETECTORS + LOOSE_DETECTORS,
    min_example_owners: int = MIN_EXAMPLE_OWNERS,
    min_example_repositories: int = MIN_EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Scan the full texts and return one row per candidate secret, classified by its frequency in the corpus.

    Returns ``doc_id``, ``text_hash``, ``kind``, ``start``, ``value_start`` and exclusive ``end`` (0-based code point
    offsets), ``value_sha256``, ``n_repositories``, ``n_owners`` and the first ``verdict`` that applies:

    - ``example``: the value appears under at least ``min_example_owners`` owners, or under multiple owners in at
      least ``min_example_repositories`` repositories.
    - ``placeholder``: the value does not look random.
    - ``live``: the value appears under exactly one owner, in any number of repositories.
    - ``shared``: the value appears under a few owners.

    Matches are leftmost and non-overlapping within a kind; a match that is too short still consumes its text. A null
    or empty text has no candidates. Null counts as one distinct repository, owner or id. Duplicate rows are reported
    once, and ``text_hash``, the ``xxhash64`` of the text, distinguishes different texts that share an id. Columns
    other than ``doc_id``, ``text``, ``repository`` and ``owner`` are ignored, and empty input returns an empty result.
    """
    return classify_matches(
        scan_texts(docs, repository, owner, detectors),
        min_example_owners,
        min_example_repositories,
    )


def scan_texts(
    docs: DataFrame,
    repository: str,
    owner: str,
    detectors: Sequence[Detector] = BASE_DETECTORS + LOOSE_DETECTORS,
) -> DataFrame:
    """Return ``doc_id``, ``repository``, ``owner``, ``text_hash`` and hashed ``matches`` for every input row.

    This is the only pass over the texts. To process a corpus incrementally, persist each scan and classify the union.
    """
    texts = docs.select("doc_id", repository, owner, F.xxhash64("text"), "text").toDF(
        *_PROVENANCE_COLUMNS, "text"
    )
    matches = F.flatten(
        F.array_compact(
            F.array(*(_find_matches(F.col("text"), detector) for detector in detectors))
        )
    )
    return stage(texts.select(*_PROVENANCE_COLUMNS, matches.alias("matches"))).rows


def classify_matches(
    scanned: DataFrame,
    min_example_owners: int = MIN_EXAMPLE_OWNERS,
    min_example_repositories: int = MIN_EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Classify the output of :func:`scan_texts` into the findings described in :func:`find_secrets`."""
    candidates = stage(_extract_candidates(scanned)).rows

    # Each step is partially aggregated before its shuffle, so even a value in a third of all documents causes no skew.
    occurrences = candidates.select("value_sha256", "owner", "repository").distinct()
    counts_by_owner = occurrences.groupBy("value_sha256", "owner").count()
    frequencies = counts_by_owner.groupBy("value_sha256").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )

    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    verdict = (
        F.when(
            (n_owners >= min_example_owners)
            | ((n_owners > 1) & (n_repositories >= min_example_repositories)),
            "example",
        )
        .when(~F.col("looks_random"), "placeholder")
        .when(n_owners == 1, "live")
        .otherwise("shared")
    )
    joined = skew_aware_join(
        candidates, frequencies, "value_sha256", row_id=["doc_id", "text_hash", "start"]
    )
    location_cols = ["doc_id", "text_hash", "kind", "start", "value_start", "end"]
    return joined.select(
        *location_cols,
        "value_sha256",
        n_repositories,
        n_owners,
        verdict.alias("verdict")
    )


def _extract_candidates(scanned: DataFrame) -> DataFrame:
    """Explode the matches into one row per candidate, with its offsets.

    Spark does not report match positions, so offsets are running sums of the match and preceding gap lengths.
    """
    matches = (
        scanned.select(*_PROVENANCE_COLUMNS, F.inline("matches"))
        .repartition(*_PROVENANCE_COLUMNS)
        .distinct()
    )
    end_offset = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy(*_PROVENANCE_COLUMNS, "kind").orderBy("ordinal")
    )
    candidates = matches.withColumn("end", end_offset).filter("long_enough")
    start_offsets = {
        "start": F.col("end") - F.col("length"),
        "value_start": F.col("end") - F.col("value_length"),
    }
    return candidates.withColumns(start_offsets).drop(
        "ordinal", "gap", "length", "value_length", "long_enough"
    )


def _find_matches(text: Column, detector: Detector) -> Column:
    """Return one detector's matches, or null if there are none. A text without matches is scanned only once."""
    pattern = F.lit(detector.pattern)
    parts = F.arrays_zip(
        F.split(text, detector.pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, detector.group).alias("value"),
    )

    def build_match_struct(part: Column, ordinal: Column) -> Column:
        value = part["value"]
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            ordinal.alias("ordinal"),
            F.length(part["gap"]).alias("gap"),
            F.length(part["match"]).alias("length"),
            F.length(value).alias("value_length"),
            (F.length(value) >= detector.least_length).alias("long_enough"),
            F.sha2(value, 256).alias("value_sha256"),
            _looks_random(value).alias("looks_random"),
        )

    matched_parts = F.filter(parts, lambda part: part["match"].isNotNull())
    return F.when(
        text.rlike(detector.pattern), F.transform(matched_parts, build_match_struct)
    )


def _looks_random(value: Column) -> Column:
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARS
    )
    is_plain_words = value.rlike(r"^[A-Z]?[a-z_.-]*$")
    return (
        (F.length(value) >= MIN_RANDOM_LENGTH)
        & has_enough_distinct_chars
        & ~is_plain_words
        & ~value.rlike(PLACEHOLDER_PATTERN)
    )
