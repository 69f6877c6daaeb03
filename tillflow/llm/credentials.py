"""Detect secrets and distinguish widely copied examples from credentials that belong to a single owner.

Uses only built-in DataFrame functions, so no text leaves the JVM. Only hashes of the values are stored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.llm.frames import salted_join, deduplicate_by_id, select_texts
from tillflow.sources.scratch import Steps, materialize


@dataclass(frozen=True)
class SecretKind:
    """A detection rule: a Java regex whose capture `group` holds the secret and must end the match.

    Matches of a `base` kind are always reported. Other matches are reported only if they look live.
    """

    name: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    base: bool = False


# Credential patterns: assignments, access key IDs, long hex strings, and formats published by issuers.
SECRET_KINDS = (
    SecretKind(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
        base=True,
    ),
    SecretKind("access", r"AKIA[A-Z0-9]{16,}", base=True),
    SecretKind("hex", r"[0-9a-f]{24,}", base=True),
    SecretKind(
        "vendor", r"(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{20,}"
    ),
    SecretKind("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    SecretKind("url", r"://[^\s:/@]++:([^\s:/@]++)(?=@)", group=1, min_chars=6),
    SecretKind(
        "private_key",
        r"PRIVATE KEY-----\s++([A-Za-z0-9+/=\r\n]{32,}+)(?=-----END)",
        group=1,
    ),
)

# Common placeholders used instead of real credentials.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|x{5}"
)
_MIN_DISTINCT_CHARS = 5

_SENSITIVE_VERDICTS = ("live", "shared")

_CHUNK_CHARS = 256


def find_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
    kinds: Sequence[SecretKind] = SECRET_KINDS,
) -> DataFrame:
    """Detect and classify secrets, returning one row per occurrence.

    Returns `doc_id`, `kind`, `kind_rank`, `base`, `match_start`, `start`, `end`, `value_sha256`, the value's
    corpus-wide `owners` and `repositories` counts, and a `verdict`:

    - `example` if it occurs for at least `min_example_owners` owners and `min_example_repositories` repositories;
    - `placeholder` if it contains a common placeholder or has few distinct characters;
    - otherwise `live` if it has one owner, or `shared` if it has several.

    Matches of each kind are leftmost and non-overlapping. Positions are code point offsets, with `end` exclusive.
    The value begins at `start`; the full match, such as an assignment with its keyword, begins at `match_start`.
    `owner` and `repository` are column names; null counts as a distinct value in both. Rows with a null ID are
    dropped, and the rest are deduplicated by ID, keeping the lexicographically greatest text.
    """
    docs = deduplicate_by_id(
        select_texts(
            docs, F.col(owner).alias("owner"), F.col(repository).alias("repository")
        )
    )
    with Steps(docs.sparkSession) as steps:
        candidates = steps.keep(_find_candidates(docs, kinds))
        ownership = steps.keep(_aggregate_ownership(candidates))
        joined = salted_join(
            candidates, ownership, "value_sha256", "sightings", "doc_id", "start"
        )
        is_example = (F.col("owners") >= min_example_owners) & (
            F.col("repositories") >= min_example_repositories
        )
        verdict = (
            F.when(is_example, "example")
            .when(~F.col("looks_live"), "placeholder")
            .when(F.col("owners") == 1, "live")
            .otherwise("shared")
        )
        classified = joined.withColumn("verdict", verdict).filter(
            F.col("base") | F.col("verdict").isin(*_SENSITIVE_VERDICTS)
        )
        match_columns = (
            "doc_id",
            "kind",
            "kind_rank",
            "base",
            "match_start",
            "start",
            "end",
        )
        return materialize(
            classified.select(
                *match_columns, "value_sha256", "owners", "repositories", "verdict"
            )
        )


def redact(
    docs: DataFrame, secrets: DataFrame, length_column: str | None = None
) -> DataFrame:
    """Replace live and shared secrets with `[SECRET]`, and all other detected secrets with `[EXAMPLE]`.

    Overlapping secrets share one mask. If present, `length_column` is updated to the redacted text's length.
    In texts that contain a secret, invalid UTF-8 bytes become U+FFFD. Everything else is unchanged, including
    null texts. Null and duplicate IDs are handled as in `find_secrets`.
    """
    preceding_window = (
        Window.partitionBy("doc_id")
        .orderBy("start", F.desc("end"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    mask = F.when(F.col("verdict").isin(*_SENSITIVE_VERDICTS), "[SECRET]").otherwise(
        "[EXAMPLE]"
    )
    spans = secrets.withColumns(
        {
            "resume": F.coalesce(F.max("end").over(preceding_window), F.lit(0)),
            "mask": mask,
        }
    )
    edit = F.when(
        F.col("start") >= F.col("resume"), F.struct("start", "resume", "mask")
    )
    edits = spans.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(edit)).alias("cuts"), F.max("end").alias("tail")
    )

    # Pack the document columns into a struct to avoid name collisions with the edit columns.
    rows = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    rows = rows.join(materialize(edits), "doc_id", "left")
    masked = _apply_masks(F.col("row.text"), F.col("cuts"), F.col("tail"))
    updates = {"text": F.col("masked"), length_column: F.length("masked")}
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns |= {
        name: F.coalesce(updated, columns[name])
        for name, updated in updates.items()
        if name in columns
    }
    return rows.withColumn("masked", masked).select(
        *(column.alias(name) for name, column in columns.items())
    )


def _apply_masks(text: Column, edits: Column, tail_start: Column) -> Column:
    """Build the redacted text, or null if `edits` is null.

    Each edit contributes the text from `resume` to `start`, followed by its `mask`. The text from `tail_start`
    onwards is appended last.

    `substr` scans from the start of the string on every call. Working on short chunks keeps the runtime linear
    rather than quadratic for texts with many secrets, such as a list of checksums.
    """

    def redact_chunks(chunks: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk_indices = F.sequence(
                *((offset / _CHUNK_CHARS).cast("int") for offset in (start, end))
            )
            joined_chunks = F.array_join(
                F.transform(chunk_indices, lambda index: F.get(chunks, index)), ""
            )
            return F.substr(joined_chunks, start % _CHUNK_CHARS + 1, end - start)

        pieces = F.transform(
            edits, lambda edit: F.concat(slice_text(edit.resume, edit.start), edit.mask)
        )
        return F.concat(
            F.array_join(pieces, ""),
            slice_text(tail_start, F.size(chunks) * _CHUNK_CHARS),
        )

    # Pass the chunks as a lambda argument so they are computed once rather than once per edit.
    chunked = F.array(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_CHUNK_CHARS}}}"), 0)
    )
    return F.when(edits.isNotNull(), F.transform(chunked, redact_chunks)[0])


def _find_candidates(docs: DataFrame, kinds: Sequence[SecretKind]) -> DataFrame:
    """Find matches that meet the minimum length. Offsets come from a running sum of match and gap lengths."""
    match_array = F.flatten(
        F.array_compact(
            F.array(*(_extract_matches(kind, rank) for rank, kind in enumerate(kinds)))
        )
    )
    matches = docs.select("doc_id", "owner", "repository", F.inline(match_array))
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split("value", ""))) >= _MIN_DISTINCT_CHARS
    )
    hashed = matches.withColumns(
        {
            "chars": F.length("value"),
            "looks_live": has_enough_distinct_chars
            & ~F.col("value").rlike(_PLACEHOLDER_PATTERN),
            "value_sha256": F.sha2("value", 256),
        }
    )
    with_offsets = hashed.withColumn(
        "end",
        F.sum("advance").over(Window.partitionBy("doc_id", "kind").orderBy("number")),
    )
    start_columns = {
        "match_start": F.col("end") - F.col("match_chars"),
        "start": F.col("end") - F.col("chars"),
    }
    candidates = with_offsets.filter("chars >= min_chars").withColumns(start_columns)
    return candidates.drop(
        "value", "number", "advance", "match_chars", "chars", "min_chars"
    )


def _extract_matches(kind: SecretKind, rank: int) -> Column:
    """Extract matches of one kind, each with its end offset relative to the previous match's end; null if none."""
    text, pattern = F.col("text"), F.lit(kind.pattern)
    matches = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, kind.group).alias("value"),
    )

    def build_match_struct(match: Column, index: Column) -> Column:
        return F.struct(
            F.lit(kind.name).alias("kind"),
            F.lit(rank).alias("kind_rank"),
            F.lit(kind.base).alias("base"),
            F.lit(kind.min_chars).alias("min_chars"),
            index.alias("number"),
            (F.length(match.gap) + F.length(match.whole)).alias("advance"),
            F.length(match.whole).alias("match_chars"),
            match.value.alias("value"),
        )

    return F.when(text.rlike(kind.pattern), F.transform(matches, build_match_struct))


def _aggregate_ownership(candidates: DataFrame) -> DataFrame:
    """Aggregate counts in stages (by repository, owner, then value) to avoid skew from common values."""
    occurrences = F.sum("sightings").alias("sightings")
    by_repository = candidates.groupBy("value_sha256", "owner", "repository").agg(
        F.count("*").alias("sightings")
    )
    by_owner = by_repository.groupBy("value_sha256", "owner").agg(
        F.count("*").alias("repositories"), occurrences
    )
    return by_owner.groupBy("value_sha256").agg(
        F.count("*").alias("owners"),
        F.sum("repositories").alias("repositories"),
        occurrences,
    )
